"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, because late data is always accepted. State is stored in Parquet tables
next to the stream's checkpoint, and every batch handler is idempotent.
"""
