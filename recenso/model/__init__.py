"""Transform string-typed staging tables into the typed model: territory, indicators and the joined sector profile."""
