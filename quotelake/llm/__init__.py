"""Preparing text for language-model training: each module holds one operator.

Operators take and return DataFrames; ``jobs`` applies them to the corpus
tables with production settings.
"""
