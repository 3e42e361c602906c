"""Readers and writers: Parquet tables, CSV files, JSON exports and relational databases."""
