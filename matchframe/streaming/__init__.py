"""Structured Streaming jobs over directories of incoming Parquet files.

Each ``start_*`` function takes feeds from :func:`matchframe.streaming.feeds.read_feed` and an output directory,
which also holds the stream's checkpoint. Restarting a job on the same directory resumes it without losing or
duplicating rows. Data can arrive weeks late, so no job sets a watermark that would drop it.
"""
