"""Operators that prepare a text corpus for training language models.

Each module provides one generic DataFrame operator; `jobs` applies them to the corpus tables.
Operators read only the specified columns, so other columns can have any name. Nothing else in
martkit depends on this package.
"""
