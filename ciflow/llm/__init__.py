"""Operators that prepare text corpora for training language models.

Every module holds one operator over DataFrames and the job that applies it to
the corpus tables.  Nothing else in the library imports this package.
"""
