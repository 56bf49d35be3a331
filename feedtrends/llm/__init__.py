"""Operators that clean, deduplicate, encode, pack and index text corpora for model training.

Each module holds one operator over a DataFrame of documents, pages or
vectors; ``jobs`` applies them to the tables of a capture folder.
"""
