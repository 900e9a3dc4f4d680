"""Tests for the corpus operators. All text, addresses and credentials are synthetic."""
