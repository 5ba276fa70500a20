"""Predefined reports over a directory of migration tables (see :mod:`matchframe.sources.tables`).

Each report takes ``(spark, data_dir)`` and returns a DataFrame. Thresholds and other options are keyword
arguments with defaults. Reports that write output also take ``output_dir``, by default a new scratch directory.
The ``*_sql`` modules provide brute-force DuckDB reference queries for most reports, used to verify them in tests.
"""
