"""Readers and writers for Parquet, CSV, SQL tables and the shared scratch folder."""
