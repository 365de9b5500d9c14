"""Structured Streaming ingest of the usage and status feeds."""
