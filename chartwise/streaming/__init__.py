"""Structured Streaming jobs that process export files as they land."""
