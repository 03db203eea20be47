"""Readers and writers: the feed and its lookups, Parquet, CSV and JSON sinks."""
