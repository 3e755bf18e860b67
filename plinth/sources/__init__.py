"""Readers and writers: named tables, CSV files, versioned Parquet tables, matrix files."""
