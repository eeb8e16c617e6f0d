"""Structured Streaming jobs over deliveries that keep arriving."""
