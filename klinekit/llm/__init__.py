"""Operators that turn a crawled corpus into training data.

Each module holds one operator on DataFrames. Documents are rows with at least
``doc_id`` and ``text``; any other columns are carried along untouched.
"""
