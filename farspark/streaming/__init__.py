"""Structured Streaming jobs over the item delivery log."""
