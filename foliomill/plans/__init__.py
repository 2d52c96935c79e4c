"""Batch jobs: entry points that take folders and table names, and store their results."""
