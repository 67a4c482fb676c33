"""Data sources and sinks: Parquet tables, the store, file systems, databases and services."""
