"""Tests for the library. All file names, catalog rows and verdicts are synthetic."""
