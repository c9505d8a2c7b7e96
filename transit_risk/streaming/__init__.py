"""Structured Streaming jobs that keep the monthly figures current as rows are published."""
