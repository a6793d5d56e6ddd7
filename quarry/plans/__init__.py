"""Runnable jobs: each takes a session and the folder holding the input
tables (one Parquet file per table) and returns the job's result DataFrame."""
