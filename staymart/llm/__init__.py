"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame; `jobs` applies them to the tables in a data
directory. Nothing else in the library depends on this package.
"""
