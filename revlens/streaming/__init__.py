"""Structured Streaming jobs over landing folders of arriving files."""
