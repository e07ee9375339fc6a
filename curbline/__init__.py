"""Taxi-trip analytics on Spark: ingestion, reports, data quality, streaming, graphs and models."""

__version__ = "0.1.0"
