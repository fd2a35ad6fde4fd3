"""Externally delivered CSV files, whose headers and rows may not conform to the schema."""
