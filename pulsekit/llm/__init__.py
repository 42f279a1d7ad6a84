"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` runs them over
the tables ``documents``, ``labels`` and ``embeddings``.
"""
