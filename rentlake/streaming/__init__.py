"""Structured Streaming jobs over the order export read as a stream of files."""
