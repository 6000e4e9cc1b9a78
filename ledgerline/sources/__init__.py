"""Readers and writers: Parquet tables, landing-zone JSON lines, named tables."""
