"""Data sources and sinks: CSV files, line tables, Parquet directories and the warehouse."""
