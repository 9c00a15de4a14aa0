"""Column helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole(text: str) -> Column:
    """The text column, null read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(identifier: str, text: str) -> Column:
    """Names a row by its id and text, so that repeated and null ids stay apart by text."""
    return F.struct(F.col(identifier).alias("id"), F.xxhash64(F.col(text)).alias("text"))
