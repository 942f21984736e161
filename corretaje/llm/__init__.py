"""Operators that turn a raw text corpus into training data for language models.

Each operator has its own module and takes DataFrames; `queries` applies them to the tables in a data directory.
Nothing outside this package depends on it.
"""
