"""Cheap approximate metrics from mergeable sketches, with shuffle size independent of row count."""
