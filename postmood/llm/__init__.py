"""Preparing text corpora for training language models.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to
a folder of Parquet tables. Nothing else in the library imports this package.
"""
