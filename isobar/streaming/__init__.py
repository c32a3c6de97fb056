"""Structured Streaming jobs over a folder of landed payload files."""
