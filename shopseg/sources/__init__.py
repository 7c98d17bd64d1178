"""Readers and writers: Parquet tables, CSV exports and snapshots, JSON documents, the topic, saved models."""
