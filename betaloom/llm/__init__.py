"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator reads only ``doc_id`` and ``text``, treats null text as empty, and returns one
output row per input row, even for null IDs and duplicate rows. Empty input produces empty output.
Long texts are never truncated or skipped: they are processed in full, with memory usage proportional to their length.
Operators that filter or rewrite documents pass all other columns through unchanged, regardless of their names.
"""
