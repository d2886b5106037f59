"""Structured Streaming jobs that update tables with exactly-once semantics, handling late and duplicate rows."""
