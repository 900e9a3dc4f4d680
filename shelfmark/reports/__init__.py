"""Read-only reports on a single listing and the catalogs."""
