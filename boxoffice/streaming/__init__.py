"""Structured Streaming jobs that keep tables and counts current as feeds arrive."""
