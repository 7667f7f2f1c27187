"""Operators that prepare text for training language models.

Each module holds one operator with its own interface on DataFrames, and a thin
query ``(spark, root)`` that applies it to the tables under ``root``.
"""
