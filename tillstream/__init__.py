"""PySpark ingestion, event-time windowing and per-user statistics for an online shop's streams."""

__version__ = "0.1.0"
