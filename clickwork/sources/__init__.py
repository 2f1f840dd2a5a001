"""Readers and writers: Parquet tables with declared schemas, delimited text, models."""
