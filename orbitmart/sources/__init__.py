"""Data sources and sinks: CSV feeds, Parquet tables and the warehouse."""
