"""Structured Streaming jobs over the workflow status-change feed."""
