"""Structured Streaming jobs and incremental (resumable) batch jobs."""
