"""Jobs that write, convert and validate prediction files."""
