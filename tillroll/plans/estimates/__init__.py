"""Approximate aggregates with stated error bounds, and confidence intervals for exact metrics."""
