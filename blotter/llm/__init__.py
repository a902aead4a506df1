"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents or pages;
``jobs`` applies them to whole tables.
"""
