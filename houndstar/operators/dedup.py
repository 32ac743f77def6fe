"""Keeping one row per key.

``latest_per_key`` is written as ``row_number() = 1`` over a window so that
Spark plans a partial ``WindowGroupLimit`` before the shuffle: every map task
already keeps only its newest row per key, so a key that holds a large share
of the table sends one row per task across the network, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str]) -> DataFrame:
    """The whole newest row per key; NULL keys form one group.

    Rows are ranked by ``order_desc`` descending (strings compare in binary
    order). Ties must be copies of each other for the result to be unique.
    """
    rn = "__latest_rank"
    w = Window.partitionBy(*keys).orderBy(*[_desc(c) for c in order_desc])
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
