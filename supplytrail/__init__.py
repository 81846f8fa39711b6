"""Incremental warehouse loading and multi-stage traceability analytics of hospital supplies.

Everything runs as Spark DataFrame, SQL and Structured Streaming jobs.
"""

__version__ = "0.1.0"
