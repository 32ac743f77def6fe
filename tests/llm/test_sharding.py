from collections import Counter

import numpy as np
import pytest

from houndstar.llm.sharding import matrix_row, shuffle_to_shards, split_counts
from tests.llm.helpers import empty_docs, odd_docs


def test_matrix_has_exact_row_and_column_sums():
    blocks, cells = np.array([5, 0, 17, 100, 3]), np.array([40, 41, 44, 0])
    rows = np.array([matrix_row(b, blocks, cells, 3) for b in range(5)])
    assert rows.sum(axis=1).tolist() == blocks.tolist()
    assert rows.sum(axis=0).tolist() == cells.tolist()


def test_counts_follow_the_hypergeometric_law():
    draws = np.array([split_counts(np.random.default_rng(i), np.array([30, 10, 60]), 20) for i in range(4000)])
    assert np.allclose(draws.mean(axis=0), [6, 2, 12], atol=0.15)
    assert np.isclose(draws[:, 0].var(), 20 * .3 * .7 * 80 / 99, rtol=0.1)


def test_counts_of_huge_populations_stay_exact():
    capacity = np.array([3 * 10**9, 10**9, 5])
    counts = split_counts(np.random.default_rng(1), capacity, 10**9)
    assert counts.sum() == 10**9 and (counts <= capacity).all()


def test_few_rows_of_a_huge_population_follow_the_law():
    capacity = np.array([5 * 10**8, 15 * 10**8])
    drawn = [split_counts(np.random.default_rng(i), capacity, 3)[0] for i in range(20_000)]
    # Of so many rows, three are as good as independent.
    assert np.allclose(np.bincount(drawn, minlength=4) / len(drawn), [27 / 64, 27 / 64, 9 / 64, 1 / 64], atol=0.015)


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_every_row_lands_once_in_gapless_slots(spark, shards):
    docs = odd_docs(spark, [f"text {i % 50}" for i in range(501)]).withColumnRenamed("source", "shard")
    got = shuffle_to_shards(docs, shards, block_rows=40).collect()
    assert sorted(r["row"]["doc_id"] for r in got) == list(range(501))
    sizes = Counter(r["shard"] for r in got)
    assert len(sizes) == shards and max(sizes.values()) - min(sizes.values()) <= 1
    for s in sizes:
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sizes[s]))


def test_order_is_mixed_and_repeatable(spark):
    docs = odd_docs(spark, ["x"] * 800)
    place = lambda seed: {r["row"]["doc_id"]: (r["shard"], r["slot"]) for r in shuffle_to_shards(docs, 4, seed=seed, block_rows=50).collect()}
    one, two = place(1), place(2)
    assert one == place(1) and one != two
    neighbours = sum(one[i][0] == one[i + 1][0] for i in range(799))
    assert 120 < neighbours < 280  # a quarter of 799 when independent


def test_null_and_repeated_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, "b")], "doc_id long, text string")
    assert shuffle_to_shards(docs, 3).count() == 4
    assert shuffle_to_shards(empty_docs(spark), 3).count() == 0
