"""Structured Streaming forms of ingest and the three detectors."""
