"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents, vectors or chat
turns. The operators keep every row, work on whole texts and leave no group of
equal keys to a single task.
"""
