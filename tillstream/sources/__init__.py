"""Data sources and sinks: topics, CSV exports and Parquet tables."""
