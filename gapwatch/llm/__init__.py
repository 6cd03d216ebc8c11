"""Operators that prepare text and web pages as training data for language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters.  ``queries`` applies them to the tables of a data folder.
"""
