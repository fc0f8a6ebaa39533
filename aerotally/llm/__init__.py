"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface; ``jobs`` applies
them to the ``documents``, ``embeddings`` and ``pages`` tables of a data folder.
"""
