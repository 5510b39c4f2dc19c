"""Data sources and sinks: feed files, Parquet tables, namespaces and databases."""
