"""Readers and writers: Parquet input tables, CSV files, text reports."""
