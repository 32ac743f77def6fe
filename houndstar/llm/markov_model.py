"""Hidden Markov language model: trained by Baum-Welch over all partitions, scored by the exact forward recursion.

The latent states emit word classes, a fixed number of hash classes of words;
a word's probability is that of its class in the state times the word's share
of its class in the training texts. The first factor is a small table, however
large the vocabulary is; the second comes from corpus-wide word counts that
never leave the tasks that own the words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houndstar.llm.postings import WORD_CLASSES, word_class, word_sums
from houndstar.session import freeze, ship_package

WORD = r"[^\x20\x09-\x0D]+"
#: Stands for the end of a text; no word can equal it.
END = "\n"
STATES = 8
#: Share of each state's emissions that all states have in common, so that rare classes are possible everywhere.
COMMON = 0.2
#: Training cuts texts into sequences of this many words, each read with some words around it; scoring never cuts.
SEQUENCE, AROUND = 64, 8
PASSES = 6
#: Sequences that are followed together, and words whose emissions are added up together.
_CHUNK, _WAITING = 2048, 1_000_000


class MarkovModel:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def random(cls, states: int, symbols: int, seed: int = 0) -> MarkovModel:
        rng = np.random.default_rng(seed)
        emit = rng.uniform(0.5, 1.5, (symbols, states))
        return cls(np.full(states, 1 / states), np.full((states, states), 0.2 / states) + 0.8 * np.eye(states), emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> MarkovModel:
        """Maximise after a pass; a share of every state's emissions follows the classes' overall frequency."""
        overall = emit.sum(axis=1, keepdims=True) + 1.0
        own = (emit + 1e-9) / (emit + 1e-9).sum(axis=0)
        start, move = start + 1, move + 1
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), (1 - COMMON) * own + COMMON * overall / overall.sum())

    def expected_counts(self, seen: np.ndarray, own: np.ndarray | None = None,
                        before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected start, transition and emission counts of sequences of equal length (rows of ``seen``).

        Only words where ``own`` holds count, each with the transition to it.
        Sequences where ``before`` holds begin within a text, in an unknown state.
        """
        own = np.ones(seen.shape, bool) if own is None else own
        return self.total_counts([(seen, own, np.zeros(len(seen), bool) if before is None else before)])

    def total_counts(self, groups: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sum of :meth:`expected_counts` over groups of sequences.

        Emissions are added up for many groups at once, as each sum goes through the whole table of classes.
        """
        states = len(self.start)
        start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros((states, len(self.emit)))
        by_state = np.ascontiguousarray(self.emit.T)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def add_up() -> None:
            if waiting:
                words = np.concatenate([w for w, _ in waiting])
                for i in range(states):
                    emit[i] += np.bincount(words, weights=np.concatenate([p[i] for _, p in waiting]), minlength=len(self.emit))
                waiting.clear()

        for seen, own, before in groups:
            first, moved, likely = self._posterior(by_state, seen, own, before)
            start += first
            move += moved
            there = np.flatnonzero(own.T)
            waiting.append((seen.T.ravel()[there], likely.take(there, axis=1)))
            if sum(len(w) for w, _ in waiting) > _WAITING:
                add_up()
        add_up()
        return start, move * self.move, emit.T

    def _posterior(self, by_state: np.ndarray, seen: np.ndarray, own: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start counts, transition counts yet to be multiplied by ``move``, and the probability of each state at each word.

        Sequences are the last axis of all arrays, so that every step works on long runs of numbers.
        """
        n, steps = seen.shape
        states, kind = len(self.start), by_state.dtype
        emit, own = by_state.take(seen.T, axis=1), own.T.astype(kind)
        forward, into = np.empty((states, steps, n), kind), np.ascontiguousarray(self.move.T)
        state = np.where(before, 1 / states, self.start[:, None]).astype(kind)
        for t in range(steps):
            now = np.multiply(into @ state if t else state, emit[:, t], out=forward[:, t])
            scale = 1 / np.maximum(now.sum(axis=0), np.finfo(kind).tiny)
            now *= scale
            emit[:, t] *= scale
            state = now
        move, backward = np.zeros((states, states)), np.ones((states, n), kind)
        # With both directions scaled alike, their product is the probability of each state.
        for t in range(steps - 1, 0, -1):
            ahead = emit[:, t] * backward
            forward[:, t] *= backward
            backward = self.move @ ahead
            ahead *= own[t]
            move += forward[:, t - 1] @ ahead.T
        forward[:, 0] *= backward
        return forward[:, 0, ~before].sum(axis=1, dtype=float), move, forward.reshape(states, -1)

    def log10_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each sequence, however long."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        starts = np.concatenate([[0], np.cumsum(lengths[order])])[:-1]
        flat = np.concatenate([texts[i] for i in order]) if len(texts) else np.zeros(0, np.int64)
        total, state = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        shorter = -lengths[order]
        for t in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(shorter, -t, side="left"))
            prior = state[:live] if t == 0 else state[:live] @ self.move
            state = prior * self.emit[flat[starts[:live] + t]]
            scale = np.maximum(state.sum(axis=1), 1e-300)
            state /= scale[:, None]
            total[:live] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out


def _sequences(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts cut into training sequences, those of equal length together, as :meth:`MarkovModel.expected_counts` takes them.

    Every word is a sequence's own exactly once. The words around them make the
    states at a cut as sure as those in the middle of a text.
    """
    pieces = [(t[max(0, i - AROUND):i + SEQUENCE + AROUND], min(i, AROUND)) for t in texts for i in range(0, len(t), SEQUENCE)]
    for length, group in groupby(sorted(pieces, key=lambda p: len(p[0])), key=lambda p: len(p[0])):
        group = list(group)
        for i in range(0, len(group), _CHUNK):
            seen, lead = np.stack([p for p, _ in group[i:i + _CHUNK]]), np.array([n for _, n in group[i:i + _CHUNK]])
            step = np.arange(length)
            yield seen, (step >= lead[:, None]) & (step < lead[:, None] + SEQUENCE), lead > 0


def word_classes(docs: DataFrame, text: Column, id_column: str = "id") -> DataFrame:
    """Each text as the classes of its words and its end (binary, 16-bit), next to its id and ``learn``."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                # As bytes, texts split and turn to lower case at ASCII characters only, as WORD does.
                texts = [(t or b"").lower().split() + [END.encode()] for t in part.column(2).cast(pa.binary()).to_pylist()]
                codes, words = pd.factorize(np.array([w for t in texts for w in t], dtype=object))
                classes = word_class(words)[codes].astype(np.uint16)
                cuts = np.cumsum([len(t) for t in texts])[:-1]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([c.tobytes() for c in np.split(classes, cuts)], pa.binary())],
                                                 names=["id", "learn", "classes"])

    source = docs.select(F.col(id_column).alias("id"), "learn", text.alias("text"))
    schema = source.drop("text").withColumn("classes", F.lit(b"")).schema
    return source.mapInArrow(convert, schema)


def _arrays(column) -> list[np.ndarray]:
    return [np.frombuffer(c, np.uint16).astype(np.int64) for c in column]


def baum_welch(model: MarkovModel, classes: DataFrame) -> MarkovModel:
    """One full pass: every task counts its own texts, the counts are added up by word class.

    Probabilities are single-precision within a sequence, sums double-precision.
    """
    shared = classes.sparkSession.sparkContext.broadcast(MarkovModel(*[x.astype(np.float32) for x in (model.start, model.move, model.emit)]))
    states = len(model.start)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = None
        for batch in batches:
            counts = shared.value.total_counts(_sequences(_arrays(batch["classes"])))
            totals = counts if totals is None else tuple(a + b for a, b in zip(totals, counts))
        if totals is not None:
            start, move, emit = totals
            used = np.flatnonzero(emit.sum(axis=1))
            rows = np.concatenate([start[None], move, emit[used]])
            yield pd.DataFrame({"k": np.concatenate([np.arange(-1 - states, 0), used]), **{f"s{i}": rows[:, i] for i in range(states)}})

    columns = [f"s{i}" for i in range(states)]
    counted = classes.select("classes").mapInPandas(count, "k long, " + ", ".join(f"{c} double" for c in columns))
    start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emit)
    for row in counted.groupBy("k").agg(*[F.sum(c).alias(c) for c in columns]).collect():
        target = emit[row["k"]] if row["k"] >= 0 else start if row["k"] == -1 - states else move[row["k"] + states]
        target[:] = row[1:]
    return MarkovModel.from_counts(start, move, emit)


def train(classes: DataFrame, states: int = STATES, passes: int = PASSES) -> MarkovModel:
    """Train on all rows of ``classes``, whole, in every pass."""
    model = MarkovModel.random(states, WORD_CLASSES)
    for _ in range(passes):
        model = baum_welch(model, classes)
    return model


def _word_weights(words: list[str], counts: np.ndarray) -> list[np.ndarray]:
    """log10(count + 1), whether the word is known, and log10 of its share of its class."""
    classes = word_class(np.array(words, dtype=object))
    size = np.bincount(classes, weights=counts + (counts > 0), minlength=WORD_CLASSES) + 1
    return [np.log10(counts + 1), (counts > 0).astype(float), np.log10((counts + 1) / size[classes])]


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", states: int = STATES,
                passes: int = PASSES) -> DataFrame:
    """Log10 probability of every text under a model trained on the texts where ``learn`` holds.

    Returns one row per input row: ``doc_id``, ``learned``, ``n_tokens`` (words
    and the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``unigram_score`` (add-one word frequencies) and ``score`` (the hidden
    Markov model). Null and empty texts hold just their end. An empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Rows with the same id and text have the same score, so the pair serves as key even where ids repeat.
    keyed = docs.select(F.struct(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("h")).alias("id"), text.alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    sums = freeze(word_sums(keyed, "id", "text", pattern=WORD, extra_word=END, lower=True, weigh=_word_weights, columns=3, learn=F.col("learn"))
                  .select("doc_id.*", "n_words", "distinct", "sum_0", "sum_1", "sum_2"))
    classes = freeze(word_classes(keyed, F.col("text")))
    shared = docs.sparkSession.sparkContext.broadcast(train(classes.filter("learn"), states, passes))

    def likelihoods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id2": batch["doc_id"], "h2": batch["h"], "learned": batch["learn"],
                                "states_score": shared.value.log10_likelihoods(_arrays(batch["classes"]))})

    id_type = sums.schema["doc_id"].dataType.simpleString()
    scored = (classes.select("id.*", "learn", "classes").mapInPandas(likelihoods, f"id2 {id_type}, h2 long, learned boolean, states_score double")
              .groupBy("id2", "h2").agg(F.first("states_score").alias("states_score"), F.first("learned").alias("learned")))
    joined = sums.join(scored, F.col("doc_id").eqNullSafe(F.col("id2")) & (F.col("h") == F.col("h2")))
    totals = classes.filter("learn").agg(F.coalesce(F.sum(F.octet_length("classes") / 2), F.lit(0)).cast("long").alias("n")).first()["n"]
    vocabulary = sums.agg(F.coalesce(F.sum("distinct"), F.lit(0)).alias("v")).first()["v"]
    return joined.select("doc_id", "learned", F.col("n_words").alias("n_tokens"), F.col("sum_1").cast("long").alias("n_known"),
                         F.lit(totals).cast("long").alias("train_tokens"),
                         (F.col("sum_0") - F.col("n_words") * F.log10(F.lit(totals + vocabulary + 1).cast("double"))).alias("unigram_score"),
                         (F.col("states_score") + F.col("sum_2")).alias("score"))
