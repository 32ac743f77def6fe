"""Removal of passages that were seen before, byte for byte, anywhere in the corpus.

Long repeats are settled first. Texts are cut into chunks of some hundred bytes
at places that their content chooses, and all strings that begin in a chunk
have been seen before if an equal chunk has. Copies of whole documents and of
long stretches end there; the rest works only on strings that begin in new
chunks.

Every string of ``length`` bytes contains an anchor: the position of the least
hash among the short strings in it. Equal strings have equal anchors, so a
string can only be repeated where an anchor is. The surroundings of repeated
anchors are dealt into shards by the anchor's hash; each shard builds a suffix
array of its share by induced sorting, and neighbours in it with a common
prefix of ``length`` bytes are repeats of each other. The earliest one stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from houndstar.llm.suffix_array import common_prefixes, suffix_array
from houndstar.session import ship_package

LENGTH = 100
GRAM = 32
#: Average distance of the places where texts are cut into chunks.
CHUNK = 300
#: Text whose anchors are compared in one task, on average. The fewer parts there are, the more neighbouring repeats
#: of a document meet in one and become a single span.
PART_BYTES = 12_000_000
#: Bytes that one suffix array is built over, unless a single anchor has more around it.
SHARD_BYTES = 1_500_000
_FACTOR = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for factor in (_FACTOR, pow(_FACTOR, -1, 2**64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers[0][:n], _powers[1][:n]


def _slide(values: np.ndarray, width: int, better) -> np.ndarray:
    """The best value of every window of the given width."""
    best, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        best = better(best[:-step], best[step:])
        covered += step
    return best


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every string of ``gram`` bytes."""
    power, inverse = _power_tables(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * power)])
    hashes = (sums[gram:] - sums[:-gram]) * inverse[:len(data) - gram + 1]
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_FACTOR)


def anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text's bytes; every ``length`` bytes hold one, chosen by them alone."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = gram_hashes(data, gram)
    width = length - gram + 1
    least = _slide(hashes, width, np.minimum)
    around = np.pad(least, (width - 1, width - 1))
    chosen = np.flatnonzero(_slide(around, width, np.maximum) == hashes)
    return chosen, hashes[chosen]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch, as one each."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _lists(flat: np.ndarray, groups: np.ndarray, kind) -> tuple[np.ndarray, pa.Array]:
    """First index and list of values of every run of equal groups."""
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.zeros(0, np.int64)
    return starts, pa.ListArray.from_arrays(pa.array(np.append(starts, len(groups)).astype(np.int32)), pa.array(flat, kind))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def chunks(data: bytes, length: int, gram: int, chunk: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that cover the starts of all strings of ``length`` bytes in a text; equal stretches are cut alike."""
    last = len(data) - length + 1
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.flatnonzero(gram_hashes(np.frombuffer(data, np.uint8), gram) < np.uint64(2**64 // chunk))
    bounds = np.concatenate([[0], cuts[(cuts > 0) & (cuts < last)], [last]])
    return bounds[:-1], bounds[1:]


def _chunk_rows(length: int, gram: int, chunk: int):
    """A digest of every chunk with all strings that begin in it."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests = [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                data = _bytes(text)
                starts, stops = chunks(data, length, gram, chunk)
                digests += [xxh3_128_digest(data[a:b + length - 1]) for a, b in zip(starts.tolist(), stops.tolist())]
                rows.append((np.full(len(starts), i), starts, stops))
            row, starts, stops = (np.concatenate([r[k] for r in rows]) for k in range(3)) if rows else [np.zeros(0, np.int64)] * 3
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ids, marks = (batch.column(c).take(pa.array(row)) for c in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), ids, marks, pa.array(starts, pa.int32()), pa.array(stops, pa.int32())],
                                             names=["high", "low", "id", "mark", "start", "stop"])

    return emit


def _in_new_chunks(places: np.ndarray, new: list[dict], reach: int) -> np.ndarray:
    """Whether a string with its anchor at a place can begin in a new chunk: at most ``reach`` bytes before it."""
    ranges = np.array(sorted((r["start"], r["stop"]) for r in new), np.int64)
    after = np.searchsorted(ranges[:, 1], places - reach, side="right")
    return (after < len(ranges)) & (ranges[np.minimum(after, len(ranges) - 1), 0] <= places)


def _anchor_rows(length: int, gram: int, parts: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = []
                for text, new in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                    places, hashes = anchors(np.frombuffer(_bytes(text), np.uint8), length, gram)
                    kept = _in_new_chunks(places, new, length - gram)
                    found.append((places[kept], hashes[kept]))
                counts = [len(p) for p, _ in found]
                at, hashes = np.concatenate([p for p, _ in found]), np.concatenate([h for _, h in found])
                row = np.repeat(np.arange(len(found)), counts)
                owner = (hashes % np.uint64(parts)).astype(np.int64)
                order = np.argsort(owner, kind="stable")
                ids, marks = (part.column(c).to_numpy(zero_copy_only=False)[row[order]] for c in (0, 1))
                first, hashes = _lists(hashes[order].view(np.int64), owner[order], pa.int64())
                lists = [_lists(v, owner[order], kind)[1] for v, kind in ((ids, pa.int64()), (marks, pa.int64()), (at[order], pa.int32()))]
                yield pa.RecordBatch.from_arrays([pa.array(owner[order][first].astype(np.int32)), hashes, *lists], names=["part", "hashes", "ids", "marks", "places"])

    return emit


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """Of one part of the anchors, those whose hash occurs more than once, as lists per document."""
    flat = [pc.list_flatten(table[c]).combine_chunks().to_numpy(zero_copy_only=False) for c in ("hashes", "ids", "marks", "places")]
    order = np.argsort(flat[0], kind="stable")
    same = flat[0][order][1:] == flat[0][order][:-1]
    kept = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    ids, marks, places = (v[kept] for v in flat[1:])
    order = np.lexsort((places, marks, ids))
    ids, marks, places = ids[order], marks[order], places[order]
    changed = np.cumsum(np.append(True, (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1]))) if len(ids) else ids
    first, lists = _lists(places, changed, pa.int32())
    return pa.table({"id": pa.array(ids[first], pa.int64()), "mark": pa.array(marks[first], pa.int64()), "places": lists})


_SPANS = "part int, hash long, id long, mark long, start int, stop int, at int, context binary"


def _contexts(length: int, gram: int, parts: int):
    """Around each repeated anchor, the bytes that any string with this anchor can reach.

    Of equal surroundings in a batch only the earliest travels as bytes; the
    others are repeats as a whole and travel as spans.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[bytes, tuple] = {}
            spans = []
            rows = sorted(zip(*(batch.column(c).to_pylist() for c in range(4))), key=lambda r: r[:2])
            for id_, mark, text, places in rows:
                data = _bytes(text)
                for at in sorted(places):
                    start, stop = max(0, at - length + gram), min(len(data), at + length)
                    context = data[start:stop]
                    if context in first:
                        if len(context) >= length and first[context][:3] != (id_, mark, start):
                            spans.append((id_, mark, start, stop))
                    else:
                        first[context] = id_, mark, start, stop, at - start, crc32(data[at:at + gram])
            own = [(h % parts, h, i, m, a, b, at, c) for c, (i, m, a, b, at, h) in first.items()]
            own += [((i + m + a) % parts, None, i, m, a, b, None, None) for i, m, a, b in spans]
            columns = list(zip(*own)) if own else [[]] * 8
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["part", "hash", "id", "mark", "start", "stop", "at", "context"])

    return emit


def comparable_parts(contexts: list[bytes], anchor: np.ndarray, at: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each context that can share a string of ``length`` bytes with another one of its anchor; empty if none can.

    Equal strings have their anchor at the same offset. The possible offsets
    are taken a few at a time: all strings with these have most of their bytes
    in common, so contexts that differ there have no such string in common.
    """
    reach = length - gram + 1
    step = max(reach // 8, 1)
    first, last = np.full(len(contexts), np.iinfo(np.int64).max), np.full(len(contexts), -1)
    sizes = np.array([len(c) for c in contexts], np.int64)
    for earliest in range(1 - reach, 1, step):
        low = at + earliest
        high = low + step - 1
        rows = np.flatnonzero((high >= 0) & (low + length <= sizes))
        keys = np.array([xxh3_64_intdigest(contexts[i][a:b], seed) for i, a, b, seed in zip(
            rows.tolist(), high[rows].tolist(), (low[rows] + length).tolist(), anchor[rows].tolist())], np.uint64)
        _, where, times = np.unique(keys, return_inverse=True, return_counts=True)
        alike = rows[times[where] > 1]
        first[alike] = np.minimum(first[alike], np.maximum(low[alike], 0))
        last[alike] = np.minimum(high[alike] + length, sizes[alike])
    return np.where(last > 0, first, 0), np.maximum(last, 0)


def repeated_strings(contexts: list[bytes], places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Context and offset of every string of ``length`` bytes that an earlier place has too.

    ``places`` says where each context begins in the order of all texts;
    contexts may overlap.
    """
    if not contexts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = np.array([len(c) for c in contexts])
    text = np.zeros(int(sizes.sum()) + len(sizes), np.uint16)
    ends = np.cumsum(sizes + 1) - 1
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = np.frombuffer(b"".join(contexts), np.uint8).astype(np.uint16) + 1
    order = suffix_array(text, depth=length)
    together = common_prefixes(text, order, length) >= length
    owner = np.searchsorted(ends, order)
    together &= ends[owner] - order >= length
    # Runs of suffixes share their first bytes: the one at the earliest place stays.
    offset = order - (ends - sizes)[owner]
    place = places[owner] + offset
    run = np.cumsum(~together)
    least = np.full(run[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, run, place)
    repeats = (np.bincount(run)[run] > 1) & (place != least[run])
    return owner[repeats], offset[repeats]


def _resolve(length: int, gram: int):
    """In one shard, the spans of each document that are repeats."""
    def own(table: pa.Table) -> pa.Table:
        whole = table.filter(pc.is_null(table["context"]))
        rest = table.filter(pc.is_valid(table["context"])).sort_by([("id", "ascending"), ("mark", "ascending"), ("start", "ascending")])
        arrays = lambda t: [t[c].to_numpy() for c in ("id", "mark", "start", "stop")]
        ids, marks, starts, stops = arrays(rest)
        seen, distinct, copies = {}, [], []
        for i, context in enumerate(rest["context"].to_pylist()):
            if context in seen:
                k = seen[context]
                if (ids[i], marks[i], starts[i]) != (ids[k], marks[k], starts[k]):
                    copies.append(i)
            else:
                seen[context] = i
                distinct.append(i)
        spans = [np.stack(arrays(whole))] if whole.num_rows else []
        copies = np.array([i for i in copies if stops[i] - starts[i] >= length], np.int64)
        spans.append(np.stack([ids[copies], marks[copies], starts[copies], stops[copies]]))
        distinct = np.array(distinct, np.int64)
        document = np.cumsum(np.append(False, (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1]))) if len(ids) else ids
        place = (document << 32) + starts
        hashes = rest["hash"].to_numpy()[distinct]
        # Equal strings have equal anchors: an anchor whose surroundings are all alike has no others to compare.
        order = np.argsort(hashes, kind="stable")
        changed = np.append(True, hashes[order][1:] != hashes[order][:-1]) if len(order) else np.zeros(0, bool)
        anchor = np.cumsum(changed) - 1
        several = np.bincount(anchor, minlength=1)[anchor] > 1
        order, anchor, contexts = order[several], anchor[several], list(seen)
        contexts = [contexts[i] for i in order]
        begin, end = comparable_parts(contexts, anchor, rest["at"].to_numpy()[distinct[order]].astype(np.int64), length, gram)
        some = np.flatnonzero(end > begin)
        order, anchor, begin, contexts = order[some], anchor[some], begin[some], [contexts[i][begin[i]:end[i]] for i in some]
        reach = np.cumsum([len(c) for c in contexts]) // SHARD_BYTES
        shard = reach[np.searchsorted(anchor, anchor)] if len(order) else order
        for members in np.split(np.arange(len(order)), np.flatnonzero(np.diff(shard)) + 1):
            at = distinct[order[members]]
            context, offset = repeated_strings([contexts[i] for i in members], place[at] + begin[members], length)
            at, offset = at[context], offset + begin[members[context]]
            spans.append(np.stack([ids[at], marks[at], starts[at] + offset, starts[at] + offset + length]))
        ids, marks, starts, stops = np.concatenate(spans, axis=1).astype(np.int64)
        order = np.lexsort((starts, marks, ids))
        ids, marks, starts, stops = ids[order], marks[order], starts[order], stops[order]
        rows = []
        cuts = np.flatnonzero((ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1])) + 1
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(ids))):
            if b > a:
                merged = merge_spans(starts[a:b], stops[a:b])
                rows.append({"id": ids[a], "mark": marks[a], "starts": merged[0], "stops": merged[1]})
        schema = pa.schema([("id", pa.int64()), ("mark", pa.int64()), ("starts", pa.list_(pa.int64())), ("stops", pa.list_(pa.int64()))])
        return pa.Table.from_pylist(rows, schema=schema)

    return own


def _old_chunks(n_bytes: int, new: list[dict], length: int) -> list[tuple[int, int]]:
    """The bytes of all strings that don't begin in a new chunk."""
    last = max(n_bytes - length + 1, 0)
    edges = [0, *(x for r in sorted((r["start"], r["stop"]) for r in new) for x in r), last]
    return [(a, b + length - 1) for a, b in zip(edges[::2], edges[1::2]) if a < b]


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's bytes without its repeated spans."""
        for batch in batches:
            spans, kept, sizes = [], [], []
            for text, new, starts, stops in zip(*(batch.column(c).to_pylist() for c in range(1, 5))):
                data = _bytes(text)
                old = np.array(_old_chunks(len(data), new or [], length), np.int64).reshape(-1, 2)
                merged = merge_spans(np.append(old[:, 0], np.array(starts or [], np.int64)), np.append(old[:, 1], np.array(stops or [], np.int64)))
                own = list(zip(*(m.tolist() for m in merged)))
                spans.append([{"start": a, "stop": b} for a, b in own])
                edges = [0, *(x for span in own for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(data))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "removed", "kept"])

    return cut


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, gram: int = GRAM,
                   chunk: int = CHUNK) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also begins earlier.

    Earlier means in a document of smaller id, or further to the front of the
    same one. Strings are judged on the texts as given and never cross
    documents. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``removed`` (array of ``start`` and ``stop`` in bytes, apart from each
    other) and ``kept`` (binary: the remaining bytes). Null and empty texts keep
    nothing and lose nothing. Ids must be integers; a null id comes before all
    others. Rows equal in id and text count as one row and share its result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.select(F.sum(F.octet_length(F.col(text_column)).cast("long"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, ceil(size / PART_BYTES))
    least = F.lit(-2**63).cast("long")
    source = docs.select(F.coalesce(F.col(id_column).cast("long"), least).alias("id"), F.xxhash64(text_column).alias("mark"), F.col(text_column).alias("text"))
    # Whatever joins the texts is dealt into as many partitions, so that one shuffle of the texts serves all steps.
    by_document = lambda rows: rows.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), parts), "id", "mark")
    placed = by_document(source)
    # Each different chunk is new in one document. Which ones these are goes back to it, so no task sees all copies of a chunk.
    firsts = (placed.mapInArrow(_chunk_rows(length, gram, chunk), "high long, low long, id long, mark long, start int, stop int")
              .groupBy("high", "low").agg(F.min(F.struct("id", "mark", "start", "stop")).alias("at")))
    new = by_document(firsts.select("at.*")).groupBy("id", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("new"))
    fresh = placed.join(new, ["id", "mark"])
    lists = "part int, hashes array<long>, ids array<long>, marks array<long>, places array<int>"
    # Rows that repeat both id and text would seem to hold each other's strings.
    found = (fresh.select("id", "mark", "text", "new").mapInArrow(_anchor_rows(length, gram, parts), lists).groupBy("part")
             .applyInArrow(_repeated_anchors, "id long, mark long, places array<int>"))
    repeated = by_document(found).groupBy("id", "mark").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    surroundings = (placed.join(repeated, ["id", "mark"]).select("id", "mark", "text", "places")
                    .mapInArrow(_contexts(length, gram, parts), _SPANS))
    resolved = surroundings.groupBy("part").applyInArrow(_resolve(length, gram), "id long, mark long, starts array<long>, stops array<long>")
    spans = (by_document(resolved).groupBy("id", "mark")
             .agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("stops")).alias("stops")))
    original = F.when(F.col("id") != least, F.col("id"))
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
                           T.StructField("kept", T.BinaryType())])
    return placed.join(new, ["id", "mark"], "left").join(spans, ["id", "mark"], "left").select(
        original.alias("id"), "text", "new", "starts", "stops").mapInArrow(_cut(length), schema)
