"""Structured Streaming jobs: running word counts and continuous image ingest."""
