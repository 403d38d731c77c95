"""Data quality tests, table contracts and raw feed profiling."""
