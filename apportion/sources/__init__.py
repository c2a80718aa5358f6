"""Input tables: declared schemas, Parquet and CSV readers, named connections, datasets by name."""
