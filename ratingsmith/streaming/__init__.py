"""Structured Streaming jobs that keep statistics and lookup tables current."""
