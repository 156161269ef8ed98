"""Structured Streaming jobs that keep validation results current as files land."""
