"""Batch jobs that write tables: the config-driven pipeline, the data lake and its serving tables."""
