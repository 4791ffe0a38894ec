"""Readers and writers: Parquet tables and zones, delimited text (legacy encodings, decimal
commas), ZIP archives, JSON lines and JDBC warehouse tables."""
