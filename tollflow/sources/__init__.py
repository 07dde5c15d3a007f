"""Data sources and sinks: Parquet directories, CSV files, JDBC and warehouse tables."""
