"""Operators that prepare text corpora for training language models.

Each takes and returns DataFrames. ``queries`` applies them to the tables in a directory. The rest
of the library does not depend on this package.
"""
