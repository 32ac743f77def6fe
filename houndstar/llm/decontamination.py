"""Benchmark passages in training texts, found in a latent semantic space and confirmed word by word.

Benchmark items are cut into passages, weighed by TF-IDF and factored by a
randomised SVD. Every stretch of every document is projected into the latent
space; stretches close to an item's passage are compared with the item by
longest common subsequence, which also finds lightly rewritten copies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houndstar.session import ship_package

WORD = re.compile(r"\w+")
#: Passages are this many words; they begin at every half.
PASSAGE = 32
FEATURES = 65_536
RANK = 128
#: Items searched for in one pass; bounds what each task holds. Larger benchmarks take several passes.
ITEMS_PER_PASS = 4_000
#: Distinct words that a task counts before it adds them to their features; bounds its memory, not what is counted.
VOCABULARY = 200_000
#: Candidates reach this share of the similarity that an exact copy would have.
CANDIDATE_SHARE = 0.5
#: Share of an item's words that must follow each other in the text: alone, or together with the item's answer.
COPIED, REWRITTEN = 0.7, 0.5


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_features(words) -> np.ndarray:
    codes, distinct = pd.factorize(np.asarray(words, dtype=object))
    return (pd.util.hash_array(distinct, categorize=False) % np.uint64(FEATURES)).astype(np.int64)[codes] if len(codes) else codes


def common_length(one: list[str], other: list[str]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``one``."""
    places: dict[str, int] = {}
    for i, w in enumerate(one):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(one)) - 1
    row = full
    for w in other:
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(one) - row.bit_count()


class Item(NamedTuple):
    item_id: object
    words: list[str]
    answer: list[str]
    distinct: frozenset[str]


def read_item(item_id, text: str) -> Item:
    """An item's words, and those of its last sentence, which holds the answer."""
    sentences = [s for s in re.split(r"[.!?\n]+", text or "") if words_of(s)]
    words = words_of(text)
    return Item(item_id, words, words_of(sentences[-1]) if len(sentences) > 1 else [], frozenset(words))


def _contains(words: list[str], part: list[str]) -> bool:
    return bool(part) and f" {' '.join(part)} " in f" {' '.join(words)} "


def word_weights(docs: DataFrame, text_column: str) -> np.ndarray:
    """Inverse document frequency of every feature, counted over all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, texts_with = np.zeros(FEATURES + 1, np.int64), Counter()

        def settle() -> None:
            names = np.array(list(texts_with), dtype=object)
            np.add.at(totals, word_features(names), np.fromiter(texts_with.values(), np.int64, len(names)))
            texts_with.clear()

        for batch in batches:
            totals[-1] += len(batch)
            for text in batch["text"]:
                texts_with.update(set(words_of(text)))
                if len(texts_with) > VOCABULARY:
                    settle()
        settle()
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"f": used, "n": totals[used]})

    frequency = np.zeros(FEATURES + 1)
    texts = docs.select(F.col(text_column).alias("text"))
    for r in texts.mapInPandas(count, "f long, n long").groupBy("f").agg(F.sum("n").alias("n")).collect():
        frequency[r["f"]] = r["n"]
    # Words that share a feature are counted together, which may exceed the number of texts.
    return np.log((frequency[-1] + 2) / (np.minimum(frequency[:-1], frequency[-1]) + 1)).astype(np.float32)


def latent_basis(passages: DataFrame, rank: int, seed: int = 0, passes: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Randomised SVD of sparse rows (``features``, ``weights``): the features in use and their latent directions.

    Each pass multiplies a thin matrix by the rows and their transpose where the
    rows are; only the thin result is gathered.
    """
    used = np.array(sorted(r[0] for r in passages.select(F.explode("features")).distinct().collect()), np.int64)
    basis = np.random.default_rng(seed).normal(size=(len(used), min(rank, max(len(used), 1))))
    for _ in range(passes):
        basis = np.linalg.qr(basis)[0]
        shared = passages.sparkSession.sparkContext.broadcast((used, basis))

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names, thin = shared.value
            total = np.zeros_like(thin)
            for batch in batches:
                for features, weights in zip(batch["features"], batch["weights"]):
                    at = np.searchsorted(names, features)
                    np.add.at(total, at, np.outer(weights, weights @ thin[at]))
            kept = np.flatnonzero(np.abs(total).sum(axis=1))
            yield pd.DataFrame({"f": kept, "v": list(total[kept])})

        parts = passages.mapInPandas(multiply, "f long, v array<double>").groupBy("f").agg(
            F.array(*[F.sum(F.get("v", F.lit(i))) for i in range(basis.shape[1])]).alias("v"))
        basis = np.zeros_like(basis)
        for r in parts.collect():
            basis[r["f"]] = r["v"]
    return used, np.linalg.qr(basis)[0].astype(np.float32) if len(used) else basis.astype(np.float32)


def _passages(words: list[str]) -> list[list[str]]:
    starts = range(0, max(1, len(words) - PASSAGE // 2), PASSAGE // 2)
    return [words[s:s + PASSAGE] for s in starts]


class Index:
    """Latent vectors of the passages of some benchmark items."""

    def __init__(self, items: list[Item], weights: np.ndarray, used: np.ndarray, basis: np.ndarray):
        self.items, self.weights, self.basis = items, weights, np.vstack([basis, np.zeros((1, basis.shape[1]), np.float32)])
        self.row = np.full(FEATURES, len(used), np.int32)
        self.row[used] = np.arange(len(used))
        self.owner, vectors, least = [], [], []
        for k, item in enumerate(items):
            for passage in _passages(item.words):
                f = word_features(passage)
                vector = (self.basis[self.row[f]] * weights[f][:, None]).sum(axis=0)
                norm = np.sqrt((weights[f] ** 2).sum()) or 1.0
                self.owner.append(k)
                vectors.append(vector / norm)
                least.append(CANDIDATE_SHARE * (vector @ vector) / norm**2 * np.sqrt(min(len(passage), PASSAGE) / PASSAGE))
        self.vectors, self.least = np.array(vectors, np.float32), np.array(least, np.float32)

    def candidates(self, texts: list[list[str]]) -> Iterator[tuple[int, int, int, float]]:
        """Text, first word, item and similarity of every stretch that is close to an item's passage."""
        half = PASSAGE // 2
        blocks = np.array([-(-len(t) // half) for t in texts])
        first = np.concatenate([[0], np.cumsum(blocks + 1)])
        f = word_features([w for t in texts for w in t])
        if not len(f) or not len(self.vectors):
            return
        lengths = np.array([len(t) for t in texts])
        place = np.arange(len(f)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        block = np.repeat(first[:-1], lengths) + place // half
        weight = self.weights[f]
        norm = np.bincount(block, weights=weight**2, minlength=first[-1])
        known = np.flatnonzero(self.row[f] < len(self.basis) - 1)
        sums = np.zeros((first[-1] + 1, self.basis.shape[1]), np.float32)
        starts = np.flatnonzero(np.append(True, np.diff(block[known]) != 0)) if len(known) else known
        # A few thousand words at a time: their directions then stay in the processor's cache.
        for i in range(0, len(starts), 256):
            own = starts[i:i + 256]
            words = known[own[0]:starts[i + 256] if i + 256 < len(starts) else len(known)]
            sums[block[known[own]]] = np.add.reduceat(self.basis[self.row[f[words]]] * weight[words][:, None], own - own[0])
        # A passage is two neighbouring halves; an empty block ends each text.
        latent, norm = sums[:-1] + sums[1:], np.sqrt(norm + np.append(norm[1:], 0))
        latent /= np.maximum(norm, 1e-6)[:, None]
        near = np.flatnonzero(np.sqrt((latent**2).sum(axis=1)) >= self.least.min())
        for i in range(0, len(near), 2048):
            close = latent[near[i:i + 2048]] @ self.vectors.T
            rows, owners = np.nonzero(close >= self.least)
            text = np.searchsorted(first, near[i + rows], side="right") - 1
            start = (near[i + rows] - first[text]) * half
            yield from zip(text.tolist(), start.tolist(), [self.owner[b] for b in owners.tolist()], close[rows, owners].tolist())

    def leaks(self, texts: list[list[str]]) -> dict[tuple[int, int], tuple[float, float, int]]:
        """For each text and item found in it: share of the item's words in order, similarity and first word."""
        found: dict[tuple[int, int], tuple[float, float, int]] = {}
        window, present = None, set()
        for text, start, k, similarity in self.candidates(texts):
            item = self.items[k]
            reach = len(item.words) + PASSAGE // 2
            begin, end = max(0, start - reach + PASSAGE // 2), start + PASSAGE + reach
            if (text, begin, end) != window:
                window, present = (text, begin, end), set(texts[text][begin:end])
            # Words that the stretch lacks can't follow in order, so most candidates need no comparison.
            needed = REWRITTEN if item.answer and present.issuperset(item.answer) else COPIED
            if len(item.words) - len(item.distinct - present) < needed * len(item.words):
                continue
            words = texts[text][begin:end]
            share = common_length(item.words, words) / len(item.words)
            if share >= COPIED or share >= REWRITTEN and _contains(words, item.answer):
                found[text, k] = max(found.get((text, k), (0.0, 0.0, 0)), (share, similarity, begin))
        return found


def build_index(items: DataFrame, weights: np.ndarray, rank: int = RANK) -> Index:
    """Index at most ``ITEMS_PER_PASS`` items (``item_id``, ``text``)."""
    read = [i for i in (read_item(r["item_id"], r["text"]) for r in items.collect()) if i.words]

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                for passage in _passages(words_of(text)):
                    f, n = np.unique(word_features(passage), return_counts=True)
                    rows.append((f.astype(np.int64), (n * weights[f]).astype(float)))
            yield pd.DataFrame(rows, columns=["features", "weights"])

    used, basis = latent_basis(items.select("text").mapInPandas(vectors, "features array<long>, weights array<double>"), rank)
    return Index(read, weights, used, basis)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Which benchmark items each text holds, word for word or lightly rewritten.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's words that follow
    in order), ``similarity`` and ``first_word``, one row per text and item.
    An item counts as held when the share is 0.7 or more, or 0.5 or more and the
    item's last sentence appears whole. Null and empty texts and items match
    nothing; repeated rows are each reported.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    kinds = [source.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, share double, similarity double, first_word long"
    weights = word_weights(source, "text")
    groups = max(1, -(-2 * items.count() // ITEMS_PER_PASS))
    found = None
    for group in range(groups):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        shared = docs.sparkSession.sparkContext.broadcast(build_index(own, weights))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), 500):
                    part = batch.iloc[start:start + 500]
                    leaks = shared.value.leaks([words_of(t) for t in part["text"]])
                    yield pd.DataFrame([(part["doc_id"].iloc[t], shared.value.items[k].item_id, *x) for (t, k), x in leaks.items()],
                                       columns=["doc_id", "item_id", "share", "similarity", "first_word"])

        leaks = source.mapInPandas(search, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they were."""
    leaks = find_leaks(docs, benchmark, id_column).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaks, docs[id_column].eqNullSafe(leaks["leaked_id"]), "left_anti")
