"""Data quality checks for load-blocking errors and silent data loss."""
