"""Data quality checks to run on the raw data before using it for reporting."""
