"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

- Null text is treated as an empty string, and texts are never truncated.
- Input columns pass through regardless of name. An output column overwrites an input column of the same name.
- Substring dedup, near-dedup and mixing require integer ids. Hash other id types first, e.g. with ``xxhash64``.
- Empty input produces an empty DataFrame with the usual output schema.
- Results are deterministic and independent of row order and partitioning.

Nothing else in the library imports this package.
"""
