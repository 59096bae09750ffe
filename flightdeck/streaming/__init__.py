"""Structured Streaming jobs that keep reports and tables current as records arrive."""
