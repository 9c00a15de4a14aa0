"""DataFrame operators: decode, validate, flatten, encode, window and merge.

Each takes and returns a DataFrame and works on batch and streaming input
alike, except where a docstring says it needs a batch.
"""
