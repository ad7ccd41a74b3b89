"""Jobs that update the tables from re-issued source files and income revisions."""
