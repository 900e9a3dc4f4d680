"""Recurring jobs implemented as Structured Streaming queries.

Each job stores its checkpoint and published tables under one target directory. To restart a job,
call it again with the same target.
"""
