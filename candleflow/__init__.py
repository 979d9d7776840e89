"""Spark DataFrame jobs for candle aggregation, data quality checks and analytics on market trades."""

__version__ = "0.1.0"
