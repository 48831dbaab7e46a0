"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame
(or to files), with its parameters as arguments. ``queries`` applies them to a
folder of tables.
"""
