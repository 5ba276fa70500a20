"""Readers and writers: CSV, workbooks, catalog metadata and restartable output tables."""
