"""Whole jobs.  Each function takes a session and a folder of Parquet tables and returns a DataFrame."""
