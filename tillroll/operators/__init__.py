"""Domain-independent distributed operators designed to handle data skew."""
