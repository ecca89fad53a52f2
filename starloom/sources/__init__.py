"""Reading and writing: Parquet tables, CSV folders, catalog objects, versioned tables."""
