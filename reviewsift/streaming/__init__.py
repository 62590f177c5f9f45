"""Structured Streaming jobs that consume the review topic."""
