"""Data sources: ten raw Parquet feeds and two status lookup tables."""
