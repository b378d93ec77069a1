"""Preparing text for language-model training: cleaning, deduplication, scoring, tokens.

Operators take a DataFrame and the names of its columns and return either new
columns or one narrow row per document. They select what they need first, so
further columns of the input, whatever their names, do not matter. ``jobs``
applies them to a folder of tables.
"""
