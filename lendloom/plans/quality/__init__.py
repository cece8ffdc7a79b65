"""Data quality checks on the raw tables, to run after a load and before downstream jobs."""
