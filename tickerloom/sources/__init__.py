"""Data sources and sinks: schemas, Parquet tables, feed responses, landing files and databases."""
