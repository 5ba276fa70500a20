"""Batch jobs that write outputs. Each is safe to rerun after an interruption."""
