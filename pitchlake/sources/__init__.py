"""Readers and writers for the raw feed, Parquet tables, the SQL catalog and relational databases."""
