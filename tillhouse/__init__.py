"""Spark ETL, reporting, data quality checks, models and streaming jobs for a retail data warehouse."""

__version__ = "0.1.0"
