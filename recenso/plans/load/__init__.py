"""Load jobs: source files to staging, staging to model tables, and end-to-end refreshes."""
