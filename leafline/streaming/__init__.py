"""Structured Streaming jobs: the inbox watcher, scheduled ingestion and live monitoring tables."""
