"""Structured Streaming forms of the write-time rules and running reports."""
