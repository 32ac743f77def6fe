"""Byte-pair encoding and decoding of whole texts, with merges done for many words at once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from houndstar.session import ship_package

#: Texts are cut into words at spaces and newlines; other white space is left to the tokenizer's own splitter.
_LATIN = re.compile("[a-zà-öø-ž]+")
_OTHER_SPACE = re.compile(r"\s")
#: Words whose encoding a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


class MergeTable:
    """The merges of a BPE vocabulary as sorted pair keys."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words until no pair is left; ``word`` says which word each belongs to.

        Each round finds every word's lowest-ranked pair by binary search over
        the sorted keys and merges all its occurrences, left to right. Words
        without a pair leave the array.
        """
        done_symbols, done_word = [], []
        rank = self._ranks(symbols, word, np.arange(len(symbols)))
        none = len(self.keys)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            ended = best == none
            if ended.any():
                done_symbols.append(symbols[ended])
                done_word.append(word[ended])
                symbols, word, rank, best = symbols[~ended], word[~ended], rank[~ended], best[~ended]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            # In a run such as "a a a" the pairs overlap: take every other one from the left.
            run_start = np.append(True, np.diff(hits) != 1)
            offset = np.arange(len(hits)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
            hits = hits[offset % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            moved = hits - np.arange(len(hits))
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            rank[changed] = self._ranks(symbols, word, changed)
        if not done_symbols:
            return symbols, word
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each given position, or the number of merges where there is none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[found] == key) & (word[at] == word[after]) & (after > at), self.ranks[found], len(self.keys))


def byte_letters() -> list[str]:
    """The visible character that byte-level tokenizers write for each byte.

    Printable bytes stand for themselves; the others get the characters from U+0100 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts word by word, as the tokenizer file defines."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        model = parsed["model"]
        if (model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback") or model.get("dropout")
                or model.get("unk_token") or model.get("ignore_merges") or parsed["decoder"] or parsed["post_processor"]):
            raise ValueError("only plain BPE tokenizers without decoder and post-processor are supported")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in parsed["added_tokens"]):
            raise ValueError("added tokens must match the raw text exactly")
        library = Tokenizer.from_str(definition)
        if library.encode("a b", add_special_tokens=False).ids != (library.encode("a", add_special_tokens=False).ids
                                                                   + library.encode("b", add_special_tokens=False).ids):
            raise ValueError("the tokenizer must drop white space")
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.vocabulary, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.table = MergeTable(self.vocabulary, model["merges"])
        self.tokens = {i: t for t, i in self.vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.known: dict[str, tuple[bytes, str]] = {}
        letters = [t for t in self.vocabulary if len(t) == 1]
        size = max(map(ord, letters)) + 2
        self.letters, self.endings = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        for letter in letters:
            self.letters[ord(letter)] = self.vocabulary[letter]
            self.endings[ord(letter)] = self.vocabulary.get(letter + self.suffix, -1)
        table = byte_letters()
        self.bytes = np.array([ord(c) for c in table], np.uint32)
        latin = "".join(c for c in map(chr, range(0x17F)) if _LATIN.fullmatch(c))
        self.whole = [p for p, _ in self.splitter.pre_tokenize_str(latin)] == ["".join(table[b] for b in latin.encode())]

    def _split(self, sections: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of the sections' pieces, the length of each piece and the section it is from.

        The tokenizer's own normaliser and splitter make the pieces; a word of
        Latin letters alone is one piece and skips the splitter.
        """
        if any(_OTHER_SPACE.search(s) for s in sections):
            normal = [self._normalised(s) for s in sections]
        else:
            normal = self._normalised(" ".join(sections)).split(" ")
        plain = np.array([bool(self.whole and _LATIN.fullmatch(s)) for s in normal], bool)
        data = np.frombuffer((" ".join([s for s, p in zip(normal, plain) if p]) + " ").encode(), np.uint8)
        ends = np.flatnonzero(data == 32)
        lengths = [np.diff(ends, prepend=-1) - 1] if plain.any() else []
        symbols, sources = [self._symbols(self.bytes[data[data != 32]], *lengths)] if lengths else [], [np.flatnonzero(plain)]
        split = [(i, piece) for i in np.flatnonzero(~plain).tolist() for piece, _ in self.splitter.pre_tokenize_str(normal[i])]
        if split:
            lengths.append(np.array([len(piece) for _, piece in split]))
            letters = np.frombuffer("".join([piece for _, piece in split]).encode("utf-32-le"), np.uint32)
            symbols.append(self._symbols(letters, lengths[-1]))
            sources.append(np.array([i for i, _ in split]))
        if not symbols:
            return (np.zeros(0, np.int64),) * 3
        return np.concatenate(symbols), np.concatenate(lengths), np.concatenate(sources)

    def _symbols(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """First symbols of pieces, given by their letters; a piece's last letter carries the word-end mark."""
        symbols = self.letters[np.minimum(letters, len(self.letters) - 1)]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.endings[np.minimum(letters[last], len(self.endings) - 1)]
        return symbols

    def _normalised(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def _encode_sections(self, sections: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the sections in order, and where each section's begin."""
        spaced = np.array([bool(_OTHER_SPACE.search(s)) for s in sections], bool)
        ids, sources = [], []
        for chosen in (np.flatnonzero(~spaced), np.flatnonzero(spaced)):
            if len(chosen):
                symbols, lengths, source = self._split([sections[i] for i in chosen])
                word = np.repeat(np.arange(len(lengths)), lengths)
                merged, of = self.table.merge(symbols[symbols >= 0], word[symbols >= 0])
                ids.append(merged)
                sources.append(chosen[source[of]] if len(of) else of)
        source = np.concatenate(sources)
        order = np.argsort(source, kind="stable")
        return np.concatenate(ids)[order], np.searchsorted(source[order], np.arange(len(sections) + 1))

    def learn(self, words: list[str]) -> None:
        """Encode words that aren't known yet, all in one batch."""
        mixed = [w for w in words if self.special and self.special_pattern.search(w)]
        parts = {w: [s for s in self.special_pattern.split(w) if s] for w in mixed}
        sections = [*(w for w in words if w not in parts), *(s for own in parts.values() for s in own if s not in self.special)]
        if sections:
            ids, bounds = self._encode_sections(sections)
            tokens = [self.tokens[i] for i in ids.tolist()]
            data, bounds = ids.astype("<u4").tobytes(), bounds.tolist()
            for section, a, b in zip(sections, bounds, bounds[1:]):
                self.known[section] = data[4 * a:4 * b], " ".join(tokens[a:b])
        for word, own in parts.items():
            found = [(self.special[s].to_bytes(4, "little"), s) if s in self.special else self.known[s] for s in own]
            self.known[word] = b"".join([ids for ids, _ in found]), " ".join([text for _, text in found if text])

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its ids as little-endian 32-bit integers, and the text that they decode to."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        words = set().union(*split)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn([w for w in words if w not in self.known])
        out = []
        for words in split:
            found = [self.known[w] for w in words]
            out.append((b"".join([ids for ids, _ in found]), " ".join([decoded for _, decoded in found if decoded])))
        return out


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that its known words outlive a task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    Returns one row per input row: ``doc_id``, ``ids`` (binary: little-endian
    unsigned 32-bit integers) and ``decoded``, the text that the ids stand for
    with special tokens kept. Null and empty texts have no ids and decode to an
    empty text. Texts are encoded where they are read: nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    WordEncoder(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                results = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([ids for ids, _ in results], pa.binary()), pa.array([d for _, d in results], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    schema = T.StructType([T.StructField("doc_id", source.schema["doc_id"].dataType), T.StructField("ids", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])
    return source.mapInArrow(encode, schema)
