"""Structured Streaming jobs that keep marts and tables current."""
