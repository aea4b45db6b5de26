"""Readers: Parquet tables, landed JSON snapshots, CSV files, stored pages, JDBC."""
