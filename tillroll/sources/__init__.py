"""Data sources and sinks: tables, CSV files, and output and work directories."""
