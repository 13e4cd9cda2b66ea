"""Readers and writers: Parquet tables, landed pages, the topic, CSV exports."""
