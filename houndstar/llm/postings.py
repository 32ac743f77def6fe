"""Sums over the words of each document, where a word's weight depends on the whole corpus.

Both token counting and corpus word statistics need, for every document, a
sum over its distinct words of (frequency x something known only once all
occurrences of the word have met). The documents are packed into blocks; a
block lists each of its distinct words once, with the documents that hold it.
The packed lists travel to the task that owns the word, the word is weighed
there once, and only per-document partial sums travel back.

A word that a third of all documents hold arrives as one entry per block, not
one per document, so no task receives a row per occurrence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from houndstar.session import ship_package

BLOCK_CHARS = 4_000_000
BLOCK_DOCS = 20_000
#: Words fall into this many classes by hash; all words of a class are weighed by the same task.
WORD_CLASSES = 32_768


def word_class(words: np.ndarray) -> np.ndarray:
    """The class of each word, the same in every process."""
    return (pd.util.hash_array(np.asarray(words, dtype=object), categorize=False) % np.uint64(WORD_CLASSES)).astype(np.int64)


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose rows are consecutive slices of ``data`` with the given item counts."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths * data.dtype.itemsize, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _items(cell: pa.Scalar, dtype) -> np.ndarray:
    return np.frombuffer(cell.as_buffer() or b"", dtype=dtype)


def _words_of(text: str, pattern: re.Pattern, prefix: str) -> tuple[list[str], list[int] | None]:
    """The words of a text; for a text larger than a block, distinct words with counts."""
    if len(text) <= BLOCK_CHARS:
        return pattern.findall(prefix + text if text else text), None
    counts = Counter(m.group() for m in pattern.finditer(prefix + text))
    return list(counts), list(counts.values())


def _pack(ids: pa.Array, texts: list[str], learn: np.ndarray, pattern: re.Pattern, prefix: str,
          extra: str | None, parts: int, block: int, schema: pa.Schema) -> pa.RecordBatch:
    """One block: a header row with its documents and one row per owning part with words and postings."""
    flat, freqs, lengths, totals = [], [], [], []
    for text in texts:
        words, counts = _words_of(text, pattern, prefix)
        if extra is not None:
            words.append(extra)
            counts = None if counts is None else [*counts, 1]
        flat += words
        lengths.append(len(words))
        totals.append(len(words) if counts is None else sum(counts))
        freqs.append(np.ones(len(words), np.int64) if counts is None else np.array(counts, np.int64))
    codes, uniques = pd.factorize(np.array(flat, dtype=object))
    del flat
    member = np.repeat(np.arange(len(texts)), lengths)
    pair, where = np.unique(codes * len(texts) + member, return_inverse=True)
    freq = np.bincount(where, weights=np.concatenate(freqs) if freqs else None, minlength=len(pair)).astype(np.uint32)
    owner = word_class(uniques) % parts
    word_order = np.argsort(owner, kind="stable")
    rank = np.empty(len(uniques), np.int64)
    rank[word_order] = np.arange(len(uniques))
    pair_word = rank[pair // len(texts)]
    order = np.argsort(pair_word, kind="stable")
    member, freq = (pair % len(texts))[order].astype(np.uint16), freq[order]
    per_word = np.bincount(pair_word, minlength=len(uniques)).astype(np.uint32)
    used, words_in = np.unique(owner, return_counts=True)
    bounds = np.concatenate([[0], np.cumsum(words_in)])
    pairs_in = np.add.reduceat(per_word, bounds[:-1]).astype(np.int64) if len(used) else np.zeros(0, np.int64)

    n = len(used) + 1
    first = lambda value, kind: pa.array([value] + [None] * (n - 1), kind)
    words = pa.ListArray.from_arrays(pa.array(np.concatenate([[0, 0], bounds[1:]]).astype(np.int32)),
                                     pa.array(uniques[word_order], pa.string()))
    blank = np.zeros(0, np.uint32)
    columns = {
        "part": pa.array(np.concatenate([[block % parts], used]).astype(np.int32)),
        "block": pa.array(np.full(n, block, np.int64)),
        "ids": first(ids.to_pylist(), schema.field("ids").type),
        "sizes": first([len(t.encode("utf-8", "surrogatepass")) for t in texts], pa.list_(pa.int64())),
        "totals": first(totals, pa.list_(pa.int64())),
        "words": words,
        "per_word": _binary(np.concatenate([blank, per_word]), np.concatenate([[0], words_in])),
        "members": _binary(member, np.concatenate([[0], pairs_in])),
        "freqs": _binary(freq, np.concatenate([[0], pairs_in])),
        "learn": _binary(np.packbits(learn), np.array([len(np.packbits(learn))] * n)) if n == 1 else _binary(
            np.tile(np.packbits(learn), n), np.full(n, len(np.packbits(learn)))),
    }
    return pa.RecordBatch.from_arrays([columns[f.name] for f in schema], schema=schema)


def _packer(pattern: str, prefix: str, extra: str | None, lower: bool, parts: int, schema: pa.Schema):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        compiled, block = re.compile(pattern), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            if lower:
                texts = [lower_ascii(t) for t in texts]
            learn = np.array(batch.column(2).to_pylist(), dtype=bool)
            start = 0
            while start < len(texts):
                stop, chars = start, 0
                while stop < len(texts) and stop - start < BLOCK_DOCS and (stop == start or chars + len(texts[stop]) <= BLOCK_CHARS):
                    chars += len(texts[stop])
                    stop += 1
                yield _pack(batch.column(0).slice(start, stop - start), texts[start:stop], learn[start:stop],
                            compiled, prefix, extra, parts, block, schema)
                block, start = block + 1, stop

    return pack


_LOWER = {c: c + 32 for c in range(65, 91)}


def lower_ascii(text: str) -> str:
    """Lower-case the letters A to Z and nothing else."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def _weigher(weigh: Callable[[list[str], np.ndarray], np.ndarray], columns: int, schema: pa.Schema):
    def own(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        headers = table.filter(pa.compute.is_valid(table["ids"]))
        table = table.filter(pa.compute.is_null(table["ids"]))
        out = [{"block": r["block"], "ids": r["ids"], "sizes": r["sizes"], "totals": r["totals"]}
               for r in headers.select(["block", "ids", "sizes", "totals"]).to_pylist()]
        if table.num_rows:
            lists = table["words"].combine_chunks()
            encoded = lists.flatten().dictionary_encode()
            codes = encoded.indices.to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            rows = []
            learned = np.zeros(len(encoded.dictionary))
            for i, end in enumerate(ends):
                begin = ends[i - 1] if i else 0
                members = _items(table["members"][i], np.uint16)
                freqs = _items(table["freqs"][i], np.uint32)
                word = np.repeat(codes[begin:end], _items(table["per_word"][i], np.uint32))
                taught = np.unpackbits(_items(table["learn"][i], np.uint8))[members].astype(bool)
                np.add.at(learned, word[taught], freqs[taught])
                rows.append((members, freqs, word, taught))
            weights = weigh(encoded.dictionary.to_pylist(), learned)
            owned = np.zeros(len(learned), bool)
            for i, (members, freqs, word, taught) in enumerate(rows):
                sums = [np.bincount(members, weights=freqs * w[word]) for w in weights]
                fresh = np.unique(word[taught & ~owned[word]])
                owned[fresh] = True
                present = np.flatnonzero(np.bincount(members))
                out.append({"block": table["block"][i].as_py(), "members": present.astype(np.uint16).tobytes(),
                            "sums": np.concatenate([s[present] for s in sums]).tobytes(), "distinct": len(fresh)})
        return pa.Table.from_pylist(out, schema=schema)

    return own


def _adder(columns: int, schema: pa.Schema):
    def add(table: pa.Table) -> pa.Table:
        header = table.filter(pa.compute.is_valid(table["ids"]))
        n = len(header["ids"][0])
        sums = np.zeros((columns, n))
        for members, values in zip(table["members"], table["sums"]):
            if members.is_valid:
                where = _items(members, np.uint16)
                sums[:, where] += _items(values, np.float64).reshape(columns, -1)
        distinct = np.zeros(n, np.int64)
        distinct[:1] = sum(x or 0 for x in table["distinct"].to_pylist())
        head = lambda name: header[name].combine_chunks().flatten()
        return pa.Table.from_arrays([head("ids"), head("sizes"), head("totals"), pa.array(distinct),
                                     *[pa.array(s) for s in sums]], schema=schema)

    return add


def word_sums(docs: DataFrame, id_column: str, text_column: str, *, pattern: str, weigh, columns: int,
              prefix: str = "", extra_word: str | None = None, lower: bool = False, learn=None) -> DataFrame:
    """Per document, sums of frequency x weight over its words.

    ``pattern`` finds the words in ``prefix`` + text; ``extra_word`` is added
    once to every text. ``weigh(words, learned)`` gets the distinct words of
    one part of the vocabulary, with how often each occurs in the documents
    where the boolean column ``learn`` holds, and returns ``columns`` arrays of
    weights. Returns one row for each input row: ``doc_id`` (the id as it was,
    null and repeated ids included), ``n_bytes``, ``n_words``, ``distinct``
    (its values add up to the number of distinct words in learned documents)
    and ``sum_0``, ``sum_1`` and so on. A null text counts as empty. The input
    must give the same rows in the same order when a lost task reads it again,
    as files do.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                         F.coalesce(learn if learn is not None else F.lit(False), F.lit(False)).alias("learn"))
    id_type = source.schema["doc_id"].dataType
    longs = T.ArrayType(T.LongType())
    header = [T.StructField("block", T.LongType()), T.StructField("ids", T.ArrayType(id_type)),
              T.StructField("sizes", longs), T.StructField("totals", longs)]
    packed = T.StructType([T.StructField("part", T.IntegerType()), *header,
                           T.StructField("words", T.ArrayType(T.StringType())),
                           *[T.StructField(c, T.BinaryType()) for c in ("per_word", "members", "freqs", "learn")]])
    partial = T.StructType([*header, T.StructField("members", T.BinaryType()), T.StructField("sums", T.BinaryType()),
                            T.StructField("distinct", T.LongType())])
    result = T.StructType([T.StructField("doc_id", id_type), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_words", T.LongType()), T.StructField("distinct", T.LongType()),
                           *[T.StructField(f"sum_{i}", T.DoubleType()) for i in range(columns)]])
    arrow = lambda schema: _arrow_schema(schema)
    blocks = source.mapInArrow(_packer(pattern, prefix, extra_word, lower, parts, arrow(packed)), packed)
    sums = blocks.groupBy("part").applyInArrow(_weigher(weigh, columns, arrow(partial)), partial)
    return sums.groupBy("block").applyInArrow(_adder(columns, arrow(result)), result)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
