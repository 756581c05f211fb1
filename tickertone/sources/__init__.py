"""Readers and writers: Parquet tables, JSON Lines, topics and the signal index."""
