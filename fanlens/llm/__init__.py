"""Operators that turn crawled documents into training data.

Each module holds one operator over plain DataFrames. ``jobs`` applies them to
the stored tables. Nothing else in fanlens imports this package.
"""
