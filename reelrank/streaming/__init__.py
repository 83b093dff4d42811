"""Structured Streaming jobs. Each updates a table incrementally and resumes from its checkpoint."""
