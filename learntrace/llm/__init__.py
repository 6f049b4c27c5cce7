"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames (``documents``, ``pages``,
``conversations`` or ``benchmark`` tables) and, at its end, the job that applies
it to a folder of tables.  Nothing else in the package imports this one.
"""
