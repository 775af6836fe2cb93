"""Readers and writers for Parquet extracts, CSV feeds, saved API responses, warehouse tables and JDBC."""
