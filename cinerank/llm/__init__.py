"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies the operators to
the tables of one folder.  Nothing else in the library imports this package.
"""
