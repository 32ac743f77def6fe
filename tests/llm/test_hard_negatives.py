import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from houndstar.llm import hard_negatives
from houndstar.llm.hard_negatives import mine_hard_negatives, scan
from tests.compare import assert_same

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_search(rows, is_anchor, positives=5, negatives=10):
    usable = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, u, label in usable:
        if is_anchor(a):
            scores = sorted((-sum(x * y for x, y in zip(u, v)), i, same == label) for i, v, same in usable if i != a)
            for positive, p in [(-s, i) for s, i, same in scores if same][:positives]:
                near = [(-s, i) for s, i, same in scores if not same and 30 * positive <= -100 * s <= 90 * positive][:negatives]
                out += [(a, p, rank, i, positive, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random.normal(size=11).round(1)], int(random.integers(0, 3))) for i in range(150)]
    rows += [(200, None, 1), (201, [1.0] * 11, None), (202, [float("nan")] * 11, 1), (203, [float("inf")] * 11, 1), (204, [None] * 11, 1),
             (205, [], 1), (206, [3.0, 1.0], 2), (210, rows[0][1], rows[0][2]), (220, rows[0][1], rows[0][2])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("clash")).withColumn("values", F.lit(1))
    got = mine_hard_negatives(frame.repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, lambda i: i % 10 == 0)


def test_dropped_candidates_could_not_have_been_wanted():
    random = np.random.default_rng(2)
    values, anchor = random.integers(-50, 50, (40, 500)), random.integers(-50, 50, 40)
    exact = anchor @ values
    limit = int(np.partition(exact, -7)[-7])
    seen = []
    found, scores = scan(values, anchor, np.arange(500), lambda low, high: seen.append(len(low)) or high >= limit)
    assert sorted(found) == sorted(np.flatnonzero(exact >= limit)) and (scores == exact[found]).all()
    assert seen[-1] < 500


def test_empty_tables_and_no_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 1).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1)], SCHEMA), F.col("vec_id") == 2).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    assert_same(mine_hard_negatives(rows, F.col("vec_id") % 100 == 0), folder, hard_negatives.HARD_NEGATIVES)
