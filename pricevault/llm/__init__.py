"""Operators that prepare training text for language models.

Each module holds one operator as functions from DataFrame to DataFrame; ``queries`` applies
them to the ``documents``, ``pages`` and ``embeddings`` tables.
"""
