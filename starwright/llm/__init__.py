"""Operators that turn a raw text corpus into training data for language models.

The operators take DataFrames and return their full results. ``queries`` applies each of them to a directory
of corpus tables. Nothing else in the library depends on this package.
"""
