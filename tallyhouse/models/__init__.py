"""Warehouse table models, defined as DataFrame transformations that do not publish their output."""
