"""Readers and writers: Parquet tables, text lines and records, CSV ingest, text export."""
