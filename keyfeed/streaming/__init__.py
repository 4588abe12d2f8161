"""Structured Streaming jobs: the keyed load, the streaming ingest and live counters."""
