"""Batch jobs with file-based inputs and outputs."""
