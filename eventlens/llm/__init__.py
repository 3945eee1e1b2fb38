"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to the tables of a data folder.
"""
