"""Ingest messy multi-client feeds, build a star schema and run data quality tests with PySpark."""
