"""Batch jobs that read inputs, compose operators and publish tables under a target directory."""
