import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from houndstar.llm import lexical_search
from houndstar.llm.lexical_search import Postings, best_documents, rank_documents
from tests.compare import assert_same
from tests.llm.helpers import empty_docs, odd_docs


def plain_ranking(docs, items, k):
    """Every document against every item, one after another."""
    words = lambda text: re.findall(r"[^\x00-\x2f:-@\[-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(words(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_terms, df = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in items}:
        terms, scores = {t for i, text in items if i == item for t in words(text)}, []
        for doc, c in counts:
            norm = 10 + 90 * c.total() * len(counts) // n_terms
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t in terms if c[t])
            if score:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)



def test_odd_texts_rank_as_in_a_plain_search(spark):
    texts = [None, "", "ÉTÉ été x", "a b a c", "a b a c", "A,b;c_d 12", "rare a", "b " * 2_000_000 + "rare", "漢字 a", "a" * 70_000, "x\x00y İ"]
    items = [(1, "a RARE b"), (1, "x"), (2, None), (3, "漢字 y i̇ İ été"), (4, "zzz"), (None, "a"), (5, "c c c")]
    docs = odd_docs(spark, texts).withColumnRenamed("lang", "term").withColumnRenamed("source", "id")
    got = rank_documents(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string").filter("item_id IS NOT NULL"), k=3)
    assert sorted(map(tuple, got.collect())) == plain_ranking(list(enumerate(texts)), [i for i in items if i[0]], 3)


def test_sets_of_queries_may_be_split(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 2)
    texts, items = ["a b", "b c c", "d e a"], [(i, t) for i, t in enumerate(["a", "b c", "d", "e a b", "c"])]
    got = rank_documents(odd_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_ranking(list(enumerate(texts)), items, 10)


def test_windows_and_idle_lists_lose_no_document(monkeypatch):
    monkeypatch.setattr(lexical_search, "WINDOW_DOCS", 7)
    random = np.random.default_rng(5)
    for _ in range(300):
        n, lists = int(random.integers(1, 90)), []
        for _ in range(random.integers(1, 7)):
            docs = np.flatnonzero(random.random(n) < random.choice([0.02, 0.1, 0.8]))
            if len(docs):
                points = random.integers(1, random.choice([3, 100]), len(docs))
                lists.append(Postings(docs, points, int(points.max())))
        sums, place = np.zeros(n, np.int64), random.permutation(n)
        for x in lists:
            sums[x.docs] += x.points
        want = [d for d in np.lexsort((place, -sums)) if sums[d]][:4]
        docs, scores = best_documents(lists, n, 4, place) if lists else ([], [])
        assert list(docs) == want and list(scores) == list(sums[want])


def test_no_documents_or_items(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(empty_docs(spark), items).count() == 0
    assert rank_documents(odd_docs(spark, ["a"]), items.limit(0)).count() == 0


def test_null_document_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a b")], "doc_id long, text string")
    got = rank_documents(docs, spark.createDataFrame([(1, "b a")], "item_id long, text string"))
    assert [r.doc_id for r in got.orderBy("rank").collect()] == [3, None, None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    assert_same(rank_documents(read("documents"), read("benchmark")), folder, lexical_search.RANKED_DOCUMENTS)
