"""Structured Streaming jobs: admission, ingest and live revenue."""
