"""Structured Streaming jobs: per-batch handlers, running totals, keyed state, windows and records."""
