"""Structured Streaming jobs: per-file results, run progress and history finalisation."""
