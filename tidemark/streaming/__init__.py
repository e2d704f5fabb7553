"""Structured Streaming runners and long-running jobs."""
