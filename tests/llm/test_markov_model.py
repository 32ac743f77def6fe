import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from houndstar.llm import markov_model
from houndstar.llm.markov_model import END, WORD, MarkovModel, _sequences, score_texts, word_classes
from houndstar.llm.postings import lower_ascii, word_class
from tests.llm.helpers import empty_docs, odd_docs, sample_docs


def small_model():
    rng = np.random.default_rng(4)
    rows = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.uniform(size=shape))
    return MarkovModel(rows(3), rows(3, 3), rows(3, 5).T)


def paths(model, seen):
    for path in product(range(3), repeat=len(seen)):
        p = model.start[path[0]] * model.emit[seen[0], path[0]]
        for a, b, x in zip(path, path[1:], seen[1:]):
            p *= model.move[a, b] * model.emit[x, b]
        yield path, p


def test_likelihood_and_counts_equal_a_sum_over_all_paths():
    model, texts = small_model(), [[0, 3, 4, 1], [2], [1, 1]]
    got = model.log10_likelihoods([np.array(t) for t in texts])
    assert np.allclose(got, [math.log10(sum(p for _, p in paths(model, t))) for t in texts])
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for t in texts:
        total = sum(p for _, p in paths(model, t))
        for path, p in paths(model, t):
            start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                move[a, b] += p / total
            for s, x in zip(path, t):
                emit[x, s] += p / total
    counted = [sum(c) for c in zip(*[model.expected_counts(np.array([t])) for t in texts])]
    for mine, want in zip(counted, (start, move, emit)):
        assert np.allclose(mine, want)


def test_cut_texts_count_like_whole_ones():
    rng, model = np.random.default_rng(9), small_model()
    texts = [rng.integers(0, 5, n) for n in (0, 1, 63, 64, 65, 130, 700, 2000)]
    cut = [sum(c) for c in zip(*[model.expected_counts(*s) for s in _sequences(texts)])]
    whole = [sum(c) for c in zip(*[model.expected_counts(t[None]) for t in texts if len(t)])]
    assert np.isclose(cut[2].sum(), sum(map(len, texts))) and np.isclose(cut[1].sum(), sum(len(t) - 1 for t in texts if len(t)))
    for mine, want in zip(cut, whole):
        assert np.allclose(mine, want, rtol=0.002, atol=0.01)


def test_groups_counted_together_add_up_to_the_same(monkeypatch):
    rng, model = np.random.default_rng(3), small_model()
    groups = list(_sequences([rng.integers(0, 5, n) for n in (1, 7, 7, 90, 300)]))
    apart = [sum(c) for c in zip(*[model.expected_counts(*g) for g in groups])]
    for waiting in (1, 150, 10_000):
        monkeypatch.setattr(markov_model, "_WAITING", waiting)
        for mine, want in zip(model.total_counts(groups), apart):
            assert np.allclose(mine, want)


def test_classes_are_those_of_the_words(spark):
    texts = ["A\u00a0b \u2003c\x1cD\x0be\x85f", "\u00c4 \u0130 K", " ", "", None, "x\r\nY\tx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("learn", F.lit(True))
    got = {r.id: np.frombuffer(r.classes, np.uint16).tolist() for r in word_classes(docs, F.col("text")).collect()}
    assert got == {i: word_class([*re.findall(WORD, lower_ascii(t or "")), END]).tolist() for i, t in enumerate(texts)}


@pytest.mark.parametrize("source", ["odd", "sample"])
def test_unigram_part_equals_plain_counts(spark, data_root, source):
    docs = odd_docs(spark) if source == "odd" else sample_docs(spark, data_root)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(lower)) + ["\n"] for r in docs.collect()}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    got = score_texts(docs, F.col("doc_id") % 3 != 0, passes=1).collect()
    assert len(got) == len(tokens)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.learned) == (len(own), sum(w in counts for w in own), n, r.doc_id % 3 != 0)
        assert math.isclose(r.unigram_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)


def test_states_predict_held_out_texts_better_than_word_counts(spark, data_root):
    docs = sample_docs(spark, data_root, "sf0.01")
    total = (score_texts(docs, F.col("doc_id") % 5 != 0).filter("NOT learned")
             .agg(F.sum("score").alias("model"), F.sum("unigram_score").alias("words")).first())
    assert total.model > 0.97 * total.words


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (1, "c")], "doc_id long, text string")
    assert score_texts(docs, F.lit(True), passes=1).count() == 4
    assert score_texts(empty_docs(spark), F.lit(True)).count() == 0
