"""Structured Streaming ingest and continuously maintained rollups."""
