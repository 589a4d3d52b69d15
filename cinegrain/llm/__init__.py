"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface over any DataFrame
and a thin query function ``(spark, root)`` that applies it to the corpus
tables (``documents``, ``pages``, ``embeddings``, ``labels``) below ``root``.
"""
