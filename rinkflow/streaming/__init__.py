"""Incremental table updates with Structured Streaming as responses arrive."""
