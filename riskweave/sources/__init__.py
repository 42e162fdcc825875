"""Declared schemas, readers, ingestion of landed files, and sinks."""
