"""Structured Streaming jobs that update tables incrementally as feed files arrive.

Rows may be restated weeks later and late data must not be dropped, so there are no watermarks.
Each job stores its state in Parquet and is idempotent, so a retried batch is not double-counted.
"""
