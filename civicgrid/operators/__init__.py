"""Transformations from DataFrames to DataFrames, independent of where the data is stored."""
