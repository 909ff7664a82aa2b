"""Readers and writers: parquet tables, CSV folders, run history, saved models."""
