"""Restartable Structured Streaming jobs over item and edge streams."""
