"""Bike-share trip analytics on Spark: ingestion, warehouse, reports, models and live scoring."""

__version__ = "0.1.0"
