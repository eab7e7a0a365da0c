"""Structured Streaming jobs over the command and announcement logs."""
