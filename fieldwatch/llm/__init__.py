"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents; ``queries`` applies the
operators to a folder of tables.  Nothing else in the package imports this one.
"""
