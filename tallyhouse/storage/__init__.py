"""Storage layer: Parquet tables, batch logs and scratch directories."""
