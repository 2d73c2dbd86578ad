"""Operators that prepare large text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``evlens.llm.queries`` applies them to the ``documents`` table of a folder.
"""
