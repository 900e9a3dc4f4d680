"""Machine learning jobs trained on file names, review labels and change history."""
