"""Operators that prepare text, pages and embeddings for training data.

Nothing else in the library imports this package.  Each operator takes
DataFrames and returns DataFrames; :mod:`craftdw.llm.queries` applies them to a
folder of tables.
"""
