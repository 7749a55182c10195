"""Operators that turn crawled documents into language-model training data.

Each module holds one operator on DataFrames of texts; ``jobs`` runs them over
a folder of tables. Nothing else in the library depends on this package.
"""
