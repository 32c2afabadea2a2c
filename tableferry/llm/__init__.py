"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or web pages) and
the job that applies it to a whole table.  Nothing outside this package
imports it.
"""
