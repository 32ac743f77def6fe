import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from houndstar.llm.suffix_array import common_prefixes, suffix_array
from houndstar.llm.suffix_dedup import remove_repeats
from tests.llm.helpers import empty_docs, odd_docs, sample_docs


def shared(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@given(st.lists(st.integers(0, 4), min_size=1, max_size=80))
def test_suffix_array_and_common_prefixes(symbols):
    order = suffix_array(np.array(symbols, np.uint16)).tolist()
    assert order == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    want = [0] + [min(9, shared(symbols[a:], symbols[b:])) for a, b in zip(order, order[1:])]
    assert common_prefixes(np.array(symbols, np.uint16), np.array(order), 9).tolist() == want


def plain_removal(texts, length):
    """Remaining bytes and removed spans, with every string seen so far in a set."""
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - length + 1):
            string = data[a:a + length]
            if string in seen:
                gone[a:a + length] = b"\1" * length
            seen.add(string)
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out[i] = (len(data), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def assert_removed(docs, length, gram, chunk=300):
    want = plain_removal({r.doc_id: r.text for r in docs.collect()}, length)
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in remove_repeats(docs, length=length, gram=gram, chunk=chunk).collect()}
    assert got == want


@pytest.mark.parametrize("length,gram,chunk", [(12, 4, 300), (12, 4, 15), (20, 7, 30), (20, 7, 60)])
def test_made_up_repeats(spark, length, gram, chunk):
    rng = random.Random(length)
    passages = ["".join(rng.choices("abcdé ", k=rng.randrange(5, 60))) for _ in range(40)]
    texts = ["".join(rng.choice([*passages, "a" * 50, "xy" * 30]) for _ in range(rng.randrange(0, 7))) for _ in range(150)]
    texts += ["".join(rng.choice(passages) for _ in range(40))] * 2 + texts[:20]
    assert_removed(odd_docs(spark, texts), length, gram, chunk)


def test_sample_equals_a_plain_search(spark, data_root):
    assert_removed(sample_docs(spark, data_root, "sf0.01"), 100, 32)


def test_odd_repeated_and_empty_tables(spark):
    assert_removed(odd_docs(spark).withColumnRenamed("source", "places"), 10, 4)
    docs = spark.createDataFrame([(None, "x" * 9), (3, "x" * 9), (3, None), (7, "y" * 9), (7, "y" * 9)], "doc_id long, text string")
    got = {(r.doc_id, r.n_bytes): bytes(r.kept) for r in remove_repeats(docs, length=9, gram=3).collect()}
    assert got == {(None, 9): b"x" * 9, (3, 9): b"", (3, 0): b"", (7, 9): b"y" * 9}
    assert remove_repeats(empty_docs(spark)).count() == 0
