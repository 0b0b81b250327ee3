"""Structured Streaming jobs: incremental ingest, clinical alerts and identity refresh."""
