"""Structured Streaming jobs that keep bar and indicator tables current."""
