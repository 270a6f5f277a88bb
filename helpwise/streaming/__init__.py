"""Structured Streaming jobs: incremental scoring, feeds and rollups."""
