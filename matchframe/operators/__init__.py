"""Operators that take and return DataFrames, independent of file I/O and of specific tables."""
