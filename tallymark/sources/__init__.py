"""Readers and writers for Parquet files, text exports and keyed tables with upsert support."""
