"""Readers and writers: Parquet tables, CSV, JSON records, metrics files, images."""
