"""Structured Streaming jobs: continuous ingest, quarantine, latest records, counts, summaries and alerts."""
