"""Transformations that take and return DataFrames without writing any tables."""
