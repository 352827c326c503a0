"""Readers and writers: Parquet tables, CSV files, report folders, ad-hoc SQL."""
