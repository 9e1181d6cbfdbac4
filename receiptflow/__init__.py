"""Batch and streaming Spark analytics that turn point-of-sale receipts into store totals."""

__version__ = "0.1.0"
