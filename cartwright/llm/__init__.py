"""Operators for preparing a text corpus for language-model training.

Nothing else in the library imports this package; it can be left out of an
installation.
"""
