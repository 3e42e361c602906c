"""Corpus preparation for language models: filtering, deduplication, search, mixing and tokenization.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row, including duplicates, gets its own result. Empty input produces empty output.
- A null ``doc_id`` sorts last.
- Extra columns never affect the result. A column with the same name as an output column is overwritten.
"""
