"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation over a table of documents, pages, vectors or
chat turns; ``jobs`` applies them to the tables of a folder.
"""
