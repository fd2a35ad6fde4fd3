"""Batch and streaming sales analytics over invoice lines on Apache Spark."""

__version__ = "0.1.0"
