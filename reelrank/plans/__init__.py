"""Batch jobs that read inputs from storage, apply operators and models, and write the outputs."""
