"""Readers and writers: Parquet tables, staged snapshots, HTTP lookups and databases."""
