"""Workflows that build, test, refresh and repair a persisted warehouse."""
