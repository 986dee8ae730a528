"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents (or pages, or chat
messages); nothing else in the library depends on this subpackage.
"""
