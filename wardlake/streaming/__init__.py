"""Structured Streaming jobs, built from the same transformations as the batch jobs."""
