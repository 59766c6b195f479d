"""Preparation of text corpora for training language models.

Each module holds one operator with its own interface; queries.py applies them
to the tables of a folder (documents, labels, embeddings).
"""
