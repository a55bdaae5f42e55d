"""Structured Streaming jobs that keep tables current as files, updates and requests arrive."""
