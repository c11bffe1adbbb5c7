"""Incremental sync as a Structured Streaming job over record changes."""
