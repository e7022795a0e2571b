"""Readers and writers for export directories, CSV files, uploaded sheets and stored Parquet tables."""
