"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text`` columns and follows these rules, unless documented otherwise:

- Null texts are treated as empty, and texts are never truncated.
- A null ``doc_id`` is allowed and sorts last.
- Duplicate rows are preserved, and empty input produces empty output.
- Added columns overwrite existing columns of the same name; all other columns pass through unchanged.

Nothing else in Shelfwise imports this package.
"""
