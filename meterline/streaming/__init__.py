"""Structured Streaming versions of the bill ingest and the quarterly summary."""
