"""Batch jobs, grouped by subject."""
