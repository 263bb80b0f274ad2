"""Operators that transform a document table into training data for language models.

A document table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- An operator returns one row per input row, so duplicates are preserved and empty input produces
  empty output.
- Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are never truncated. Task memory scales with the longest text, not the total input size.
- Added columns replace input columns of the same name; other columns pass through.
- A **word** is a run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""
