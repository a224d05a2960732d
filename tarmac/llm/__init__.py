"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with a function over DataFrames, and a
``run_...`` job that reads the tables of a folder and returns the result.
The package stands alone: nothing else in the library imports it.
"""
