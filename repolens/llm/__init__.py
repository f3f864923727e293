"""Preparation of text corpora for language-model training.

Each module holds one operator over tables of documents (or web pages); ``queries`` applies them
to whole input tables.  Nothing else in the library imports this subpackage.
"""
