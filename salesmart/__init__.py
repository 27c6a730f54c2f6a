"""Retail sales ETL on Spark: load CSV exports into a snowflake-schema warehouse and data marts."""

__version__ = "0.1.0"
