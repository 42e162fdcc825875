"""Streaming ingest of the security log."""
