"""Operators that prepare a text corpus for training a language model.

Each module implements one DataFrame operator; ``jobs`` applies them to a standard set of tables. Nothing outside this
subpackage depends on it.

Operators select only the columns they need, so extra input columns never cause name collisions. Empty input produces
an empty result. Each operator's docstring describes how it handles nulls, ties and duplicate rows.
"""
