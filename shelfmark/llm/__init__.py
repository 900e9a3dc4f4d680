"""Prepare a text corpus for language-model training.

Every operator takes and returns a DataFrame. Unless documented otherwise, it preserves all input
rows and columns, treats null text as empty, gives duplicate rows the same result, and returns empty
output for empty input. An output column replaces an input column of the same name.
"""
