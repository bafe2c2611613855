"""Structured Streaming operators and state management across micro-batches."""
