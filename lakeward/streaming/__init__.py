"""Structured Streaming jobs that incrementally update lake datasets."""
