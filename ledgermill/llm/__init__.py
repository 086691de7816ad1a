"""Operators that turn a text corpus into training data.

Each module implements one operator as DataFrame functions and ends with the query that applies it
to a data folder. Nothing else in the library imports this package.
"""
