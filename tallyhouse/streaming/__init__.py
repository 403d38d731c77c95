"""Streaming jobs that incrementally update stored tables from raw rows.

Spark may replay a micro-batch after a failure. Every merge in this package is idempotent, and none
drops late-arriving rows.
"""
