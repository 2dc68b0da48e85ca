"""Structured Streaming jobs over the session and assignment logs."""
