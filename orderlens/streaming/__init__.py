"""Structured Streaming jobs: order ingest and incrementally maintained reports."""
