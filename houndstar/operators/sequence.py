"""Ordered scans within a key that stay balanced when one key is huge.

A window partitioned by a key alone puts all rows of that key in one task. If
one breed, check or policy holds a large share of the table, that task holds
it too. These helpers split each key into consecutive *blocks* (a column that
is monotone in the scan order, such as the load id or the day) and run the
window per (key, block). Each block then gets the state it needs from the
blocks before it through a small summary with one row per block, which is the
only part scanned per key; it is joined back on (key, block).

``keys`` must not be NULL. ``order`` must be ascending and start with a column
that ``block`` is a non-decreasing function of.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _block_windows(keys: Sequence[str], block: str, order: Sequence[str]):
    in_block = Window.partitionBy(*keys, block).orderBy(*order)
    across = Window.partitionBy(*keys).orderBy(block)
    return in_block, across


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
                  cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` in the previous row of the same key.

    The first row of a key gets NULL. One window pass per (key, block) gives
    the previous row inside each block and marks each block's last row; the
    last rows (one per block) are shifted by one block per key and joined back
    to the first row of the following block.
    """
    in_block, across = _block_windows(keys, block, order)
    first, last = "__first_in_block", "__last_in_block"
    local = (df.withColumn(first, F.row_number().over(in_block) == 1)
             .withColumn(last, F.lead(F.lit(1)).over(in_block).isNull()))
    for c in cols:
        local = local.withColumn(prefix + c, F.lag(c).over(in_block))
    tails = local.where(F.col(last)).select(*keys, block, F.struct(*[F.col(c) for c in cols]).alias("__last"))
    carry = tails.select(*keys, block, F.lag("__last").over(across).alias("__carry"))
    out = local.join(carry, list(keys) + [block], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col(first), F.col(f"__carry.{c}")).otherwise(F.col(prefix + c)))
    return out.drop(first, last, "__carry")


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
                  name: str = "position") -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order``."""
    in_block, across = _block_windows(keys, block, order)
    local = df.withColumn("__pos_in_block", F.row_number().over(in_block))
    sizes = df.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("__n"))
    before = sizes.select(
        *keys, block,
        F.coalesce(F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    out = local.join(before, list(keys) + [block], "left")
    return out.withColumn(name, (F.col("__before") + F.col("__pos_in_block")).cast("bigint")).drop(
        "__pos_in_block", "__before")


def with_last_marked(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
                     value: Column, name: str) -> DataFrame:
    """Add ``name``: the latest non-NULL ``value`` at or before each row of its key."""
    in_block, across = _block_windows(keys, block, order)
    tmp, last = "__mark", "__last_in_block"
    local = (df.withColumn(tmp, value)
             .withColumn(name, F.last(tmp, ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn(last, F.lead(F.lit(1)).over(in_block).isNull()))
    tails = local.where(F.col(last)).select(*keys, block, F.col(name).alias("__block_last"))
    carry = tails.select(*keys, block, F.last("__block_last", ignorenulls=True).over(
        across.rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    out = local.join(carry, list(keys) + [block], "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.col("__carry"))).drop(tmp, last, "__carry")
