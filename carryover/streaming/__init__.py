"""Structured Streaming jobs that ingest deliveries as they arrive."""
