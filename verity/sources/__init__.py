"""Readers and writers: Parquet tables, article CSV files, saved models, JSON verdicts."""
