"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``reports`` holds the
thin queries that run them over the tables ``documents``, ``benchmark``, ``labels``
and ``pages`` of a folder. Nothing else in the library imports this package.
"""
