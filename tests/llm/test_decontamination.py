import random

from hypothesis import given
from hypothesis import strategies as st

from houndstar.llm.decontamination import common_length, find_leaks, without_leaks, words_of
from tests.llm.helpers import empty_docs, odd_docs, sample_docs


def plain_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


@given(st.lists(st.sampled_from("abcd")), st.lists(st.sampled_from("abcd")))
def test_common_subsequence(a, b):
    assert common_length(a, b) == plain_length(a, b)


def test_copied_and_rewritten_items_are_found_and_nothing_else(spark, data_root):
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    rng = random.Random(1)
    filler = [w for r in sample_docs(spark, data_root).limit(80).collect() for w in r.text.split()]
    texts, want = [], set()
    for r in items.collect():
        words = r.text.split()
        changed = [("another" if i % 9 == 4 else w) for i, w in enumerate(words)]
        for copy in (words, changed):
            if len(words) >= 12:
                want.add((len(texts), r.item_id))
            n, at = rng.randrange(10, 400), rng.randrange(len(filler) - 1000)
            texts.append(" ".join([*filler[at:at + n], *copy, *filler[at + n:at + 2 * n]]).upper())
    known = {tuple(words_of(r.text)) for r in items.collect()}
    assert len(known) > 10
    got = {(r.doc_id, r.item_id) for r in find_leaks(odd_docs(spark, texts), items).collect()}
    assert len(want - got) <= 0.02 * len(want), want - got
    own = {(d, i) for d, i in got if d // 2 != i}
    assert len(own) <= 0.1 * len(got), own


def test_whole_sample_against_a_plain_search(spark, data_root):
    docs, items = sample_docs(spark, data_root, "sf0.01"), spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    texts = {r.doc_id: f" {' '.join(words_of(r.text))} " for r in docs.collect()}
    held = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if f" {' '.join(words_of(r.text))} " in t}
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    print(len(held), len(got), sorted(held - got)[:9], sorted(got - held)[:9])
    assert held <= got
    assert without_leaks(docs, items).count() == len(texts) - len({d for d, _ in got})


def test_odd_and_empty_tables(spark):
    items = odd_docs(spark).selectExpr("doc_id item_id", "text")
    assert find_leaks(odd_docs(spark), items).count() >= 0
    assert find_leaks(empty_docs(spark), items).count() == 0
    assert find_leaks(odd_docs(spark), items.limit(0)).count() == 0
