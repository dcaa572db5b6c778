"""Data sources and sinks: landing zones, Parquet tables and SQL databases."""
