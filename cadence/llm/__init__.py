"""Operators that prepare text, vectors and pages for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them to
a folder of tables (``documents``, ``embeddings``, ``pages``, ``labels``).
"""
