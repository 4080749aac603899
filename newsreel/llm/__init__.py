"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (an id column and
a text column); ``queries`` applies them to the stored tables.  Nothing in
the rest of the library imports this package.
"""
