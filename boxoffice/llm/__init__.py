"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
saved corpus tables.
"""
