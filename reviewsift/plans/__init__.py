"""Batch jobs that compose operators and models into pipelines and write their outputs."""
