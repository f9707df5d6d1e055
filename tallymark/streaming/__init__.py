"""Structured Streaming jobs that ingest files from a landing folder.

Each module provides a class for the live stream and a function that backfills it from a table in the data folder.
"""
