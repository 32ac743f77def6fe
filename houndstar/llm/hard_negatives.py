"""Hard negatives for contrastive training: close vectors of another label, found without comparing them in full.

Vectors are stored by dimension, in blocks. For each anchor, a block's
dimensions are read in the order of the anchor's own magnitudes, the largest
first. After each few dimensions the highest and lowest values of those still
unread bound every candidate's final score, and candidates that can't come
into question any more are dropped from the rest of the scan. What remains at
the end has exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from houndstar.session import freeze, ship_package

#: Anchors that are searched for at once, sent to all tasks; a larger number is split.
ANCHORS = 4096
#: Dimensions read between two looks at the bounds.
STEP = 8


def _by_dimension(vectors: pa.Array, scale: float) -> np.ndarray:
    """floor(scale * x) with one row per dimension; vectors shorter than the longest end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    out = np.zeros((int(lengths.max(initial=0)), len(lengths)), np.int64)
    member = np.repeat(np.arange(len(lengths)), lengths)
    out[np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths), member] = values
    return out


def vertical_blocks(rows: DataFrame, anchors: Column, id_column: str, vector_column: str, label_column: str, scale: float) -> DataFrame:
    """Usable rows in blocks that hold their vectors by dimension, saved to the checkpoint folder."""
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").alias("label"), vector.alias("vector"),
                         F.coalesce(anchors, F.lit(False)).alias("anchor")).filter(finite & F.col("label").isNotNull() & F.col("id").isNotNull())
    kinds = {f.name: f.dataType for f in usable.schema.fields}
    schema = T.StructType([T.StructField("ids", T.ArrayType(kinds["id"])), T.StructField("labels", T.ArrayType(kinds["label"])),
                           T.StructField("anchors", T.ArrayType(T.BooleanType())), T.StructField("values", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist([{
                    "ids": batch["id"].to_pylist(), "labels": batch["label"].to_pylist(), "anchors": batch["anchor"].to_pylist(),
                    "values": _by_dimension(batch["vector"], scale).tobytes()}], schema=arrow)

    ship_package(rows.sparkSession)
    return freeze(usable.mapInArrow(pack, schema))


def scan(values: np.ndarray, anchor: np.ndarray, candidates: np.ndarray,
         wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that stay ``wanted`` throughout and their exact inner products with ``anchor``.

    ``wanted`` gets the lowest and highest scores that the candidates can still
    have and says which ones come into question.
    """
    n = min(len(values), len(anchor))
    order = np.argsort(-np.abs(anchor[:n]), kind="stable")
    ends = anchor[order, None] * np.stack([values[:n].min(axis=1, initial=0), values[:n].max(axis=1, initial=0)], axis=1)[order]
    rest = np.zeros((n + 1, 2), np.int64)
    rest[:n] = np.cumsum(np.sort(ends, axis=1)[::-1], axis=0)[::-1]
    scores = np.zeros(len(candidates), np.int64)
    for start in range(0, n, STEP):
        if not len(candidates):
            break
        for d in order[start:start + STEP]:
            if anchor[d]:
                scores += anchor[d] * values[d, candidates]
        low, high = rest[min(start + STEP, n)]
        keep = wanted(scores + low, scores + high)
        candidates, scores = candidates[keep], scores[keep]
    return candidates, scores


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _least(scores: np.ndarray, k: int) -> int:
    """The k-th highest score, or the lowest number there is if there are fewer."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else np.iinfo(np.int64).min


def _each_block(blocks: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Rows that ``work(ids, labels, values)`` yields for each block."""
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (np.array(batch[c][i].as_py()) for c in ("ids", "labels"))
                values = np.frombuffer(batch["values"][i].as_buffer(), np.int64).reshape(-1, len(ids))
                yield pa.RecordBatch.from_pylist(list(work(ids, labels, values)), schema=arrow)

    return blocks.mapInArrow(run, schema)


def _positives(blocks: DataFrame, anchors, k: int, id_type: str) -> DataFrame:
    def nearest(ids, labels, values):
        for anchor, label, vector in anchors.value:
            others = np.flatnonzero((labels == label) & (ids != anchor))
            found, scores = scan(values, vector, others, lambda low, high: high >= _least(low, k))
            for i in _first(ids[found], scores, k):
                yield {"anchor_id": anchor, "positive_id": ids[found[i]].item(), "positive_score": int(scores[i])}

    found = _each_block(blocks, nearest, f"anchor_id {id_type}, positive_id {id_type}, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k).drop("n")


def _negatives(blocks: DataFrame, anchors, positives, k: int, low_percent: int, high_percent: int, id_type: str) -> DataFrame:
    def in_windows(ids, labels, values):
        for anchor, label, vector in anchors.value:
            near = positives.value.get(anchor, [])
            windows = {score: (-(-low_percent * score // 100), high_percent * score // 100) for _, score in near}

            def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                keep = np.zeros(len(low), bool)
                for least, most in windows.values():
                    inside = low[(low >= least) & (high <= most)]
                    keep |= (high >= max(least, _least(inside, k))) & (low <= most)
                return keep

            found, scores = scan(values, vector, np.flatnonzero(labels != label), wanted)
            chosen = {}
            for score, (least, most) in windows.items():
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                chosen[score] = inside[_first(ids[found[inside]], scores[inside], k)]
            for positive, score in near:
                for i in chosen[score]:
                    yield {"anchor_id": anchor, "positive_id": positive, "negative_id": ids[found[i]].item(),
                           "positive_score": score, "negative_score": int(scores[i])}

    found = _each_block(blocks, in_windows, f"anchor_id {id_type}, positive_id {id_type}, negative_id {id_type}, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.select("anchor_id", "positive_id", F.row_number().over(best).alias("rank"), "negative_id", "positive_score",
                        "negative_score").filter(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                        high_percent: int = 90, scale: float = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label") -> DataFrame:
    """The closest rows of other labels that are still clearly further away than a positive.

    ``anchors`` says which rows are anchors. An anchor's positives are the
    closest other rows of its label. For each, the result lists the closest
    rows of other labels whose score is between ``low_percent`` and
    ``high_percent`` of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores are inner products of floor(scale * x); equal
    ones stand by id.

    Rows with a null id, label, vector or component take no part, nor do those
    with one that isn't finite. Where vectors differ in length, missing
    components count as zero. Anchors without positives or without rows in
    question give no rows, as does an empty table. Ids should be unique.
    Anchors are compared with all rows, so work grows with both numbers.
    """
    spark = rows.sparkSession
    blocks = vertical_blocks(rows, anchors, id_column, vector_column, label_column, scale)
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    count = blocks.select(F.sum(F.size(F.filter("anchors", lambda a: a)))).first()[0] or 0
    groups, result = max(ceil(count / ANCHORS), 1), None
    for group in range(groups):
        mine = lambda i: F.pmod(F.xxhash64(i), F.lit(groups)) == group
        chosen = rows.filter(anchors & mine(F.col(f"`{id_column}`")))
        packed = _by_rows(vertical_blocks(chosen, F.lit(True), id_column, vector_column, label_column, scale))
        shared = spark.sparkContext.broadcast(packed)
        near: dict = {}
        for r in _positives(blocks, shared, positives, kind).orderBy("anchor_id", F.desc("positive_score"), "positive_id").toLocalIterator():
            near.setdefault(r.anchor_id, []).append((r.positive_id, r.positive_score))
        some = _negatives(blocks, shared, spark.sparkContext.broadcast(near), negatives, low_percent, high_percent, kind)
        result = some if result is None else result.union(some)
    return result


def _by_rows(blocks: DataFrame) -> list[tuple]:
    """Id, label and vector of every row in ``blocks``, which hold a bounded number of anchors."""
    out = []
    for block in blocks.toLocalIterator():
        values = np.frombuffer(block["values"], np.int64).reshape(-1, len(block.ids))
        out += zip(block.ids, block.labels, np.ascontiguousarray(values.T))
    return out


#: The same search as one statement over a table ``embeddings``.
HARD_NEGATIVES = """
WITH usable AS (
  SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
  SELECT a.vec_id AS anchor_id, b.vec_id AS other, a.label = b.label AS same, list_inner_product(a.v, b.v)::BIGINT AS score
  FROM usable a, usable b WHERE a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id
), positives AS (
  SELECT anchor_id, other AS positive_id, score AS positive_score FROM scores WHERE same
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, other) <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, other)::INT AS rank,
       other AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT same AND 30 * positive_score <= 100 * score AND 100 * score <= 90 * positive_score
QUALIFY rank <= 10
"""
