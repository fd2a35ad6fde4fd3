"""Incremental maintenance of stored tables, without full rebuilds."""
