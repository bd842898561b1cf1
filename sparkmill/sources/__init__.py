"""Readers and writers: Parquet tables, CSV with R-style conventions, snapshots."""
