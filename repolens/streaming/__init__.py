"""Structured Streaming loads of landed snapshot files into the history table."""
