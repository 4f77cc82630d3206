"""Data quality checks for sources and models, and feed freshness monitoring."""
