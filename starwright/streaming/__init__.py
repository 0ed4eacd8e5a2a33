"""Structured Streaming jobs for incremental deliveries."""
