"""Data sources and sinks: Parquet tables, landing files, JSON payloads and databases."""
