"""Structured Streaming forms of the ingest, board and metric jobs."""
