"""Structured Streaming jobs: continuous line ingest and running daily
statistics, both restartable from their checkpoints."""
