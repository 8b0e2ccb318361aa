"""Operators that prepare text for training language models.

Each module holds one operator with its general function (DataFrame in,
DataFrame out) and, below it, the query over the ``documents``, ``pages`` or
``embeddings`` table of a data folder. Nothing outside this subpackage needs it.
"""
