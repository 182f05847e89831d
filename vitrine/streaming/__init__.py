"""Incremental jobs on Structured Streaming: ingest, alerts, running aggregates and merges."""
