"""Data sources and sinks: landing files, databases and Parquet tables."""
