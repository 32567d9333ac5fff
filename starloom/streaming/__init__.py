"""Structured Streaming jobs: CDC publisher, consumers, event logs and real-time metrics."""
