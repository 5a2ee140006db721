"""Operators that turn a corpus of documents into training data.

Every operator takes a DataFrame plus column names and parameters, keeps
its results whole at any size, and treats missing text as stated in its
docstring. The module ``queries`` applies them to the landed tables.
"""
