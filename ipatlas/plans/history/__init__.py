"""Jobs that track changes to blocks and places across releases."""
