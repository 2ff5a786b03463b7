"""Prepare text corpora for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and ignore all other columns,
regardless of name. Null text is treated as empty, a null ``doc_id`` sorts last, and empty input
produces an empty result. Nothing else in the library depends on this package.
"""
