"""Jobs that rebuild the served tables from downloaded releases or landed files."""
