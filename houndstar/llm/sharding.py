"""Uniform shuffle of a corpus into shards whose row counts differ by one at most.

Rows start in blocks (by a hash of their key) and end in cells, the slots of a
shard cut into equal stretches. A communication matrix says how many rows go
from each block to each cell. It is drawn from the multivariate hypergeometric
law, the one that a uniformly random permutation of all rows would give, so
every cell gets exactly its size. Each block permutes its rows, deals them out
by its row of the matrix, and each cell permutes what it received.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houndstar.session import ship_package

BLOCK_ROWS = 2_000
#: Blocks and cells at most; beyond, they get larger instead. Bounds what is sent to the tasks to 0.5 MB.
MOST_BLOCKS = 65_536
#: numpy draws hypergeometric counts only from populations below this size.
_EXACT = 10**9


def _log_poisson(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Log probability of counts under the Poisson law, without the cancellation of large factorials."""
    few = np.minimum(x, 15).astype(int)
    direct = few * np.log(mean) - mean - np.log(np.cumprod(np.r_[1.0, 1:16]))[few]
    big, off = np.maximum(x, 16.0), (np.maximum(x, 16.0) - mean) / mean
    stirling = 1 / (12 * big) - 1 / (360 * big**3) + 1 / (1260 * big**5)
    return np.where(x < 16, direct, -mean * ((1 + off) * np.log1p(off) - off) - np.log(2 * np.pi * big) / 2 - stirling)


def _draw_large(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Hypergeometric counts from populations of any size.

    If every row is taken independently with one probability, the good ones
    among them follow this law given that ``taken`` are taken in all. So the
    count of the smaller part is drawn from its binomial law and accepted in
    proportion to the probability that the larger part gives the rest.
    """
    less, more, total = np.minimum(good, bad), np.maximum(good, bad), good + bad
    out = np.where(taken == total, less, 0)
    left = np.flatnonzero((less > 0) & (taken > 0) & (taken < total))
    while len(left):
        n, m, share = more[left], taken[left], taken[left] / total[left]
        weight = lambda x: _log_poisson(x, n * share) + _log_poisson(n - x, n * (1 - share))
        drawn = rng.binomial(less[left], share)
        rest, likeliest = m - drawn, np.minimum(np.floor((n + 1) * share).astype(np.int64), n)
        possible = (rest >= 0) & (rest <= n)
        accepted = possible & (np.log1p(-rng.random(len(left))) <= weight(np.clip(rest, 0, n)) - weight(likeliest))
        out[left[accepted]] = drawn[accepted]
        left = left[~accepted]
    return np.where(good <= bad, out, taken - out)


def _draw(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Of ``taken`` rows from ``good + bad``, how many are good; element by element."""
    small = good + bad < _EXACT
    out = np.zeros(len(good), np.int64)
    if small.any():
        out[small] = rng.hypergeometric(good[small], bad[small], taken[small])
    if not small.all():
        out[~small] = _draw_large(rng, good[~small], bad[~small], taken[~small])
    return out


def split_counts(rng: np.random.Generator, capacity: np.ndarray, taken: int) -> np.ndarray:
    """How many of ``taken`` rows fall into each cell, drawn without replacement from ``capacity``."""
    size = 1 << max(0, int(len(capacity) - 1).bit_length())
    levels = [np.pad(capacity, (0, size - len(capacity)))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    counts = np.array([taken], np.int64)
    for level in reversed(levels[:-1]):
        pairs = level.reshape(-1, 2)
        left = _draw(rng, pairs[:, 0], pairs[:, 1], counts)
        counts = np.stack([left, counts - left], axis=1).ravel()
    return counts[:len(capacity)]


def matrix_row(block: int, block_rows: np.ndarray, cell_rows: np.ndarray, seed: int) -> np.ndarray:
    """One block's row of the communication matrix.

    The blocks are halved again and again; each half gets its share of the
    cells from a draw seeded by the range of blocks, so every task that walks
    to its own block sees the same draws and the columns add up exactly.
    """
    low, high, capacity = 0, len(block_rows), cell_rows.astype(np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        left = split_counts(np.random.default_rng([seed, low, high]), capacity, int(block_rows[low:middle].sum()))
        low, high, capacity = (low, middle, left) if block < middle else (middle, high, capacity - left)
    return capacity


def _cells(rows: int, shards: int, per_shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shard, first slot and size of every cell."""
    sizes = rows // shards + (np.arange(shards) < rows % shards)
    cuts = (sizes[:, None] * np.arange(per_shard + 1)) // per_shard
    return np.repeat(np.arange(shards), per_shard), cuts[:, :-1].ravel(), np.diff(cuts, axis=1).ravel()


def shuffle_to_shards(docs: DataFrame, shards: int, key_column: str = "doc_id", seed: int = 0,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal all rows into shards ``0`` to ``shards - 1`` in uniformly random order.

    Returns struct column ``row`` (the input row, whatever its columns are
    called) with ``shard`` and ``slot``, the row's place in the shard, gapless
    from 0. Shard sizes differ by one row at most. The same input and seed give
    the same result, also when tasks are run again. Null keys count as one key;
    rows equal in every column are interchangeable. An empty table gives an
    empty result. Rows of one key start in one block: choose a key that is
    unique or nearly so.
    """
    spark = docs.sparkSession
    ship_package(spark)
    key = F.col(f"row.`{key_column}`")
    rows = docs.select(F.struct("*").alias("row"))
    n = docs.select(F.lit(1)).count()
    blocks = max(1, min(MOST_BLOCKS, -(-n // block_rows)))
    block = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(blocks)).cast("int")
    counts = np.zeros(blocks, np.int64)
    for r in rows.groupBy(block.alias("block")).count().collect():
        counts[r["block"]] = r["count"]
    shard, first, size = _cells(n, shards, max(1, blocks // shards))

    def targets(batches):
        for batch in batches:
            yield pd.DataFrame({"block": batch["id"].astype("int32"), "cells": [
                np.repeat(np.arange(len(size)), matrix_row(b, counts, size, seed)).astype(np.int32) for b in batch["id"]]})

    matrix = spark.range(blocks).mapInPandas(targets, "block int, cells array<int>")
    order = [F.xxhash64(key, F.lit(seed + 1)), F.xxhash64(F.col("row"))]
    dealt = (rows.withColumn("block", block)
             .withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy(*order)))
             .join(matrix, "block").select("row", F.get("cells", F.col("place") - 1).alias("cell")))
    again = Window.partitionBy("cell").orderBy(F.xxhash64(key, F.lit(seed + 2)), F.xxhash64(F.col("row")))
    pick = lambda values: F.get(F.lit(values.tolist()), F.col("cell"))
    return dealt.select("row", pick(shard).cast("int").alias("shard"),
                        (pick(first).cast("long") + F.row_number().over(again) - 1).alias("slot"))
