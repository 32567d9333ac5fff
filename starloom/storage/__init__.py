"""Parquet tables, logs and cursors that stay consistent when a job fails mid-write."""
