"""Operators that prepare a text corpus for training language models.

Each module holds one operator on any table with the columns it names; the
functions in ``jobs`` apply the operators to the corpus tables with
production parameters.
"""
