"""Readers and writers for source files, deliveries, Parquet tables and CSV exports."""
