"""Readers and writers for Parquet tables, CSV files and uploads, and tables persisted across runs."""
