"""Structured Streaming jobs that keep tables up to date and handle late or duplicate records."""
