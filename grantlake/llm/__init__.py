"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, they expect ``doc_id`` and ``text`` columns. Other columns are ignored
or passed through, regardless of their names. Nothing else in the library depends on this package.
"""
