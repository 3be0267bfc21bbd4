"""Preparing text corpora and embeddings for language-model training.

Each operator lives in a module of its own and works on any DataFrame with the columns
it is told to use; ``queries`` applies the operators to the ``documents`` and
``embeddings`` tables. Python code runs inside Spark tasks only, on bounded batches.
"""
