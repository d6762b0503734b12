"""Structured Streaming jobs: the file watcher and running reports over streams."""
