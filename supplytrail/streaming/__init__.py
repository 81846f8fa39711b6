"""Structured Streaming jobs: raw ingest, gap totals and dispensing with a lateness bound."""
