"""Ranked search for a set of query texts over all documents, by the words they share.

Documents are packed into blocks, each with its own inverted lists. Within a
block, a query's short lists are first summed into accumulators, one per
document that they hold. The accumulators then act as one more list with a
known highest score, beside the long lists. All of them are read in document
order, a window of documents at a time: lists whose highest scores together
can't reach the tenth best score so far propose no documents and are only
looked into for those that the others propose.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window
from pyspark.sql.pandas.types import to_arrow_schema

from houndstar.session import freeze, ship_package

BLOCK_CHARS = 8_000_000
#: Terms of all queries that are searched for at once; larger sets of queries are split.
QUERY_TERMS = 500_000
#: A list is short if it holds at most one document in so many.
SHORT = 16
WINDOW_DOCS = 4096

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Terms are runs of digits, letters and everything beyond ASCII; only A to Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same by bytes: what isn't part of a term becomes a space.
_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _pack(ids: pa.Array, texts: pa.Array, schema: pa.Schema) -> pa.RecordBatch:
    """One block: its documents with their lengths, and its terms with their inverted lists."""
    words = [text.as_buffer().to_pybytes().translate(_BYTES).split() if text.is_valid else [] for text in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    flat = np.empty(lengths.sum(), dtype=object)
    flat[:] = [w for some in words for w in some]
    codes, terms = pd.factorize(flat)
    pairs, times = np.unique(codes * len(words) + np.repeat(np.arange(len(words)), lengths), return_counts=True)
    held = np.bincount(pairs // len(words), minlength=len(terms))
    row = {"ids": ids.to_pylist(), "lengths": lengths.tobytes(), "n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum()),
           "terms": [{"term": t, "df": n} for t, n in zip(terms, held.tolist())],
           "docs": (pairs % len(words)).astype(np.uint32).tobytes(), "times": times.astype(np.uint32).tobytes()}
    return pa.RecordBatch.from_pylist([row], schema=schema)


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The inverted lists of all documents, one row per block of them, saved to the checkpoint folder.

    Null texts have no terms.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    schema = T.StructType([T.StructField("ids", T.ArrayType(source.schema["id"].dataType)), T.StructField("lengths", T.BinaryType()),
                           T.StructField("n_docs", T.LongType()), T.StructField("n_terms", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.StructType([T.StructField("term", T.BinaryType()), T.StructField("df", T.LongType())]))),
                           T.StructField("docs", T.BinaryType()), T.StructField("times", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            block = np.cumsum(sizes) // BLOCK_CHARS
            bounds = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(bounds, bounds[1:]):
                if stop > start:
                    yield _pack(batch["id"].slice(start, stop - start), batch["text"].slice(start, stop - start), arrow)

    ship_package(docs.sparkSession)
    return freeze(source.mapInArrow(pack, schema))


class Postings(NamedTuple):
    """What one term, or a sum of terms, adds to the scores of documents; these stand in ascending order."""

    docs: np.ndarray
    points: np.ndarray
    most: int


def _look_up(postings: Postings, docs: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(postings.docs, docs), len(postings.docs) - 1)
    return np.where(postings.docs[at] == docs, postings.points[at], 0)


def best_documents(lists: list[Postings], n_docs: int, k: int, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums over ``lists`` and their scores; equal ones by ``place``."""
    short, merged = [x for x in lists if len(x.docs) * SHORT <= n_docs], [x for x in lists if len(x.docs) * SHORT > n_docs]
    least = 1
    if short:
        sums = np.zeros(n_docs, np.int64)
        for postings in short:
            sums[postings.docs] += postings.points
        docs = np.flatnonzero(sums)
        points = sums[docs]
        merged.append(Postings(docs, points, int(points.max())))
        if len(points) >= k:
            least = int(np.partition(points, -k)[-k])
    merged.sort(key=lambda x: x.most)
    reach = np.cumsum([x.most for x in merged])
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, n_docs, WINDOW_DOCS):
        idle = int(np.searchsorted(reach, least))  # these can't reach the least score needed, even together
        if idle == len(merged):
            break
        sums = np.zeros(min(WINDOW_DOCS, n_docs - start), np.int64)
        for postings in merged[idle:]:
            a, b = np.searchsorted(postings.docs, (start, start + WINDOW_DOCS))
            sums[postings.docs[a:b] - start] += postings.points[a:b]
        found = np.flatnonzero(sums)
        for i in range(idle, 0, -1):
            found = found[sums[found] + reach[i - 1] >= least]
            sums[found] += _look_up(merged[i - 1], found + start)
        found = found[sums[found] >= least]
        docs, scores = np.concatenate([docs, found + start]), np.concatenate([scores, sums[found]])
        top = np.lexsort((place[docs], -scores))[:k]
        docs, scores = docs[top], scores[top]
        if len(scores) == k:
            least = max(least, int(scores[-1]))
    return docs, scores


def _block_lists(row: dict, vocabulary: pa.Array, weights: np.ndarray, n_docs: int, n_terms: int) -> dict[int, Postings]:
    """The lists of those terms of a block that some query has, with the points that each document gets."""
    terms = row["terms"].values
    held = terms.field("df").to_numpy(zero_copy_only=False)
    ends = np.cumsum(held)
    docs, times = (np.frombuffer(row[c].as_buffer(), np.uint32).astype(np.int64) for c in ("docs", "times"))
    lengths = np.frombuffer(row["lengths"].as_buffer(), np.int64)
    if int(lengths.max(initial=0)) * 90 * n_docs >= 2**63:
        lengths = lengths.astype(object)
    norm = (10 + 90 * lengths * n_docs // max(n_terms, 1)).astype(np.int64)
    known = pc.index_in(terms.field("term"), value_set=vocabulary)
    found = {}
    for at in np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False)):
        term, part = known[at].as_py(), slice(ends[at] - held[at], ends[at])
        points = weights[term] * (1_000_000_000 * times[part] // (1000 * times[part] + 8 * norm[docs[part]]))
        if points.any():
            found[term] = Postings(docs[part], points, int(points.max()))
    return found


def _search(index: DataFrame, queries: pa.Table, k: int, n_docs: int, n_terms: int, schema: T.StructType) -> DataFrame:
    """The best documents of each block for every query; ``queries`` has an item, a term and a weight per row."""
    encoded = pc.dictionary_encode(queries["term"].combine_chunks())
    items = queries["item_id"].to_pylist()
    weights = np.zeros(len(encoded.dictionary), np.int64)
    weights[encoded.indices.to_numpy()] = queries["weight"].to_numpy()
    wanted: dict = {}
    for item, term in zip(items, encoded.indices.to_pylist()):
        wanted.setdefault(item, []).append(term)
    shared = index.sparkSession.sparkContext.broadcast((wanted, encoded.dictionary, weights))
    arrow = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, vocabulary, weights = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                ids = row["ids"].as_py()
                place = np.empty(len(ids), np.int64)
                place[sorted(range(len(ids)), key=lambda j: () if ids[j] is None else (ids[j],))] = np.arange(len(ids))
                lists = _block_lists(row, vocabulary, weights, n_docs, n_terms)
                found = []
                for item, terms in wanted.items():
                    mine = [lists[t] for t in terms if t in lists]
                    if mine:
                        docs, scores = best_documents(mine, len(ids), k, place)
                        found += [{"item_id": item, "doc_id": ids[d], "score": s} for d, s in zip(docs.tolist(), scores.tolist())]
                yield pa.RecordBatch.from_pylist(found, schema=arrow)

    return index.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A document scores for each of an item's terms, once: more the rarer the
    term is among all documents, the more often it stands in this one and the
    shorter this one is. Only scores above 0 count; equal ones stand by document
    id. All arithmetic but the logarithm is in whole numbers, so results don't
    depend on how the documents are dealt out. Texts that share an item id form
    one item. Null and empty texts have no terms; an empty table of documents
    or items gives an empty result.
    """
    index = build_index(docs, id_column, text_column)
    totals = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = totals.docs or 0, totals.terms or 0
    lowered = F.translate(F.col(f"`{item_text}`"), UPPER, LOWER)
    asked = items.select(F.col(f"`{item_column}`").alias("item_id"),
                         F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0)).cast("array<binary>")).alias("term")).distinct()
    held = index.select(F.inline("terms")).join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (F.lit(2.0) * F.col("df") + 1))).cast("long")
    weighed = freeze(asked.join(held, "term").select("item_id", "term", weight.alias("weight")))
    schema = T.StructType([T.StructField("item_id", weighed.schema["item_id"].dataType),
                           T.StructField("doc_id", index.schema["ids"].dataType.elementType), T.StructField("score", T.LongType())])
    groups = max(ceil(weighed.count() / QUERY_TERMS), 1)
    found = None
    for group in range(groups):
        queries = weighed.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        some = _search(index, queries, k, n_docs, n_terms, schema)
        found = some if found is None else found.union(some)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.select("item_id", F.row_number().over(best).alias("rank"), "doc_id", "score").filter(F.col("rank") <= k)


#: The same ranking as one statement over ``documents`` and ``benchmark``.
RANKED_DOCUMENTS = r"""
WITH lowered AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), docs AS (SELECT doc_id, len(terms) AS n, terms FROM lowered WHERE len(terms) > 0),
total AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM docs),
tf AS (SELECT doc_id, n, term, count(*) AS tf FROM (SELECT doc_id, n, unnest(terms) AS term FROM docs) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scores AS (
  SELECT item_id, doc_id,
         sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
             * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms))))::BIGINT AS score
  FROM asked JOIN df USING (term) JOIN tf USING (term), total GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
