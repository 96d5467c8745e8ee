from ipatlas.cli import main

raise SystemExit(main())
