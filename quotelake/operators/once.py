"""Computing expensive columns once, even when later filters test them.

Catalyst pushes a filter below the projection that defines the columns it
tests, copying the defining expressions into the filter.  For a decoded
payload that means parsing the JSON again inside the filter, once for every
reference.  Columns produced by a generator are attributes the optimizer
cannot copy, so a filter on them reads the computed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """``df.select(*columns)``, with filters on the result unable to re-evaluate them.

    Every column must carry its output name (an alias or a plain column).
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
