"""Operators that prepare a text corpus for training language models.

Each module defines one operator over a DataFrame of documents; ``queries`` applies them to stored tables.
Nothing else in the library depends on this package.
"""
