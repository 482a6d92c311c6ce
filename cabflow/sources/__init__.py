"""Readers and writers: tables, landing files and the CSV ingest."""
