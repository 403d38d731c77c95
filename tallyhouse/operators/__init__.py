"""Generic DataFrame transformations, independent of the warehouse model.

Each is designed for skewed data, where a single key may hold a large share of all rows. Column
names that start with an underscore are reserved for temporary columns.
"""
