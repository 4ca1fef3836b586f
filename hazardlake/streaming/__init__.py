"""Structured Streaming jobs: processing queries, consumers, stateful steps and feed ingest."""
