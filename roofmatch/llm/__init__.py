"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Operators that
add columns overwrite existing columns of the same name and preserve the rest. Nothing else in the
library depends on this package. ``queries`` applies each operator to a data directory.
"""
