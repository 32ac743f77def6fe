"""Personal data in texts: exact formats, plus looser candidates that boosted trees accept or reject."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from houndstar.session import freeze, ship_package

KINDS = ("email", "ip", "card", "phone")
TRAINING_CANDIDATES = 20_000
#: Share of accepted candidates that must be right on the part of the labelled rows held back for calibration.
PRECISION = 0.95

_LOCAL_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Begins only at the first of a run of digits, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

#: High-recall generators; their spans may overlap each other and the exact ones.
_LOOSE = {
    "phone": re.compile(r"(?<![0-9A-Za-z.])(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-][0-9]{2,4}){2,4}(?![0-9A-Za-z])"),
    "card": re.compile(r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){11,18}(?![0-9A-Za-z])"),
}
_LOOSE_AT = re.compile(r"(?i)\s?(?:\(at\)|\[at\]|\sat\s|@)\s?")
#: Domains with and without dots that white space follows, as after a sentence: where both match, the trees choose.
_LOOSE_DOMAINS = [re.compile(rf"(?i)[a-z0-9-]{{1,63}}(?:{dot}[a-z0-9-]{{1,63}})*{dot}[a-z]{{2,63}}(?![a-z0-9])")
                  for dot in (r"(?:\s?(?:\(dot\)|\[dot\])\s?|\sdot\s|\s\.\s|\.)", r"\s?(?:\(dot\)|\[dot\]|\sdot\s|\.)\s?")]
_HINT = re.compile(r"(?i)\b(phone|tel|mobile|call|fax|card|visa|account|mail|contact|reach)\b")

#: Looser ways to write an address's at sign and dots.
_REWRITTEN = [(" (at) ", "."), ("(at)", "."), (" [at] ", " [dot] "), ("[at]", "[dot]"), (" at ", " dot "), (" at ", "."), (" @ ", "."), ("(at)", "(dot)")]
_DATE = re.compile(r"(?:19|20)[0-9]{2}[ .-](?:0[1-9]|1[0-2])[ .-](?:0[1-9]|[12][0-9]|3[01])|(?:0[1-9]|[12][0-9]|3[01])[ .-](?:0[1-9]|1[0-2])[ .-](?:19|20)[0-9]{2}")
_OTHER_NUMBER = re.compile(r"(?i)\b(version|release|serial|order|invoice|isbn|article|part|page|section|build)\b\W{0,3}(number|no|nr)?\W{0,3}$")
_SENTENCE_END = re.compile(r"[^\s.]\.\s")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether a string of digits passes the card check sum."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_LETTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def exact_spans(text: str) -> list[Span]:
    """Addresses, IPs, card and phone numbers whose form is beyond doubt, in order of place and kind."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(Span("card", *m.span()))
        if "+" in text:
            spans += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m.group())) <= 15]
    return sorted(spans, key=_order)


class _Cover:
    """Places that spans take up, for quick tests whether another one meets them."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = [], []
        for span in sorted(spans, key=lambda s: s.start):
            if self.ends and span.start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], span.end)
            else:
                self.starts.append(span.start)
                self.ends.append(span.end)

    def meets(self, span: Span) -> bool:
        last = bisect_left(self.starts, span.end) - 1
        return last >= 0 and self.ends[last] > span.start

    def add(self, span: Span) -> None:
        """Take in a span that meets none so far."""
        at = bisect_left(self.starts, span.start)
        self.starts.insert(at, span.start)
        self.ends.insert(at, span.end)


def _order(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


def _loose_emails(text: str) -> Iterator[Span]:
    for at in _LOOSE_AT.finditer(text):
        start = at.start()
        while start and text[start - 1] in _LOCAL_LETTERS:
            start -= 1
        if start < at.start():
            yield from {Span("email", start, m.end()) for domain in _LOOSE_DOMAINS if (m := domain.match(text, at.end()))}


def loose_spans(text: str) -> list[Span]:
    """Everything that might be personal data; meant to miss nothing."""
    spans = list(_loose_emails(text))
    if _DIGIT.search(text):
        spans += [Span(kind, *m.span()) for kind, pattern in _LOOSE.items() for m in pattern.finditer(text)]
    return spans


def _beside_number(text: str, span: Span) -> bool:
    return bool(re.search("[0-9][ .-]$", text[max(0, span.start - 2):span.start]) or re.match("[ .-][0-9]", text[span.end:span.end + 2]))


def _refuted(text: str, span: Span) -> bool:
    """Whether a number can't be what its form suggests: a failed check sum, an impossible length, a date or a number named otherwise."""
    if span.kind == "email":
        return False
    value = text[span.start:span.end]
    digits = "".join(_DIGIT.findall(value))
    if span.kind == "card":
        return not luhn(digits)
    return not 7 <= len(digits) <= 15 or bool(_DATE.fullmatch(value)) or bool(_OTHER_NUMBER.search(text[max(0, span.start - 30):span.start]))


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    value, before = text[span.start:span.end], text[max(0, span.start - 30):span.start]
    groups = re.findall("[0-9]+", value)
    at = _LOOSE_AT.search(value) if span.kind == "email" else None
    return [
        float(KINDS.index(span.kind)), float(len(value)), float(sum(map(len, groups))), float(len(groups)), float(max(map(len, groups), default=0)),
        float(value.count(".")), float(value.count("-")), float(value.count(" ")), float("(" in value),
        float(bool(at) and not at.group().strip().isalpha()), float(span.kind == "card" and luhn("".join(groups))), float(bool(_HINT.search(before))),
        float(_beside_number(text, span)), float(bool(_SENTENCE_END.search(value))), float(bool(at) and not value[:at.start()].isalpha()),
    ]


def _looser_forms(text: str, span: Span) -> Iterator[tuple[str, bool]]:
    """What an exact find looks like when written less strictly, and things alike that are no personal data."""
    value = text[span.start:span.end]
    if span.kind == "email":
        local, domain = value.split("@")
        letters = re.sub("[^A-Za-z]", "", local)
        for at, dot in _REWRITTEN:
            yield local + at + domain.replace(".", dot), True
            if letters and (at, dot) != (" at ", "."):
                yield letters + at + domain.replace(".", dot), True
        # The word before the address isn't a mailbox: "write at example.com" names a place.
        word = re.search(r"([A-Za-z]+)\W+$", text[max(0, span.start - 30):span.start])
        if word:
            yield f"{word[1]} at {domain}", False
    elif span.kind == "phone":
        national = re.sub(r"^\+[0-9]+[^0-9(]*", "", value)
        yield from ((form, True) for form in (value[1:], national, *(sep.join(re.findall("[0-9]+", national)) for sep in " .-")))
    elif span.kind == "card":
        yield f"{value} {value}", True


def labelled_candidates(text: str) -> list[tuple[str, str, list[float], float]]:
    """Candidates whose label is certain: kind, value, features and 1 for personal data or 0.

    Positive ones are the text's exact finds, rewritten into looser forms in
    their place. Negative ones are refuted by what they are: numbers that fail
    the card check sum, dates, serial numbers, series of numbers, sentence ends.
    Candidates that nothing confirms or refutes are left out.
    """
    exact, rows = exact_spans(text), []
    for e in exact:
        before, after = text[max(0, e.start - 40):e.start], text[e.end:e.end + 20]
        if e.kind == "email":  # ending a sentence here shows that the next word isn't part of the domain
            after = ". " + after.lstrip(" .")
        for form, private in _looser_forms(text, e):
            changed, start, end = before + form + after, len(before), len(before) + len(form)
            for s in loose_spans(changed):
                if s.kind == e.kind and s.start < end and start < s.end:
                    # A phone number may lack its country code, and of two cards each is one.
                    whole = (s.start, s.end) == (start, end) or s.kind == "phone" and s.end == end and s.start < start + 4 or s.kind == "card"
                    rows.append((s.kind, changed[s.start:s.end], features(changed, s), float(private and whole)))
    covers = {kind: _Cover([e for e in exact if e.kind == kind]) for kind in KINDS}
    for s in loose_spans(text):
        other = [kind for kind, cover in covers.items() if cover.meets(s)]
        if s.kind in other:
            continue
        value = text[s.start:s.end]
        refuted = _refuted(text, s) or (bool(_SENTENCE_END.search(value)) if s.kind == "email" else s.kind == "phone" and (bool(other) or _beside_number(text, s)))
        if refuted:
            rows.append((s.kind, value, features(text, s), 0.0))
    return rows


class BoostedTrees:
    """Trained boosted trees as plain lists, to score candidates inside a task."""

    def __init__(self, trees: list, weights: list[float], thresholds: dict[str, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, row: list[float]) -> float:
        margin = 0.0
        for node, weight in zip(self.trees, self.weights):
            while isinstance(node, tuple):
                feature, threshold, low, high = node
                node = low if row[feature] <= threshold else high
            margin += weight * node
        return 1 / (1 + np.exp(-2 * margin))


def _read_tree(lines: Iterator[str]):
    """A tree from the indented text in which the model describes it."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return float(line.split(":")[1])
    feature, threshold = re.match(r"If \(feature (\d+) <= ([-0-9.E]+)\)", line).groups()
    low = _read_tree(lines)
    next(lines)
    return int(feature), float(threshold), low, _read_tree(lines)


def _candidates(docs: DataFrame) -> DataFrame:
    """The labelled candidates of all texts."""
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for text in batch.column(0).to_pylist() if text for row in labelled_candidates(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                                              pa.array([r[2] for r in rows], pa.list_(pa.float64())), pa.array([r[3] for r in rows], pa.float64())],
                                             names=["kind", "value", "row", "label"])

    return docs.select("text").mapInArrow(examples, "kind string, value string, row array<double>, label double")


def train_trees(labelled: DataFrame, precision: float = PRECISION) -> BoostedTrees | None:
    """Fit boosted trees to candidates (``kind``, ``value``, ``row``, ``label``) and calibrate a threshold per kind.

    A fifth of the rows, by hash of the value, is held back; a kind's threshold
    is the lowest score from which on the held-back candidates are right with
    the given precision. Kinds without such a score accept nothing. None if the
    rows don't have both labels.
    """
    rows = labelled.withColumn("held", F.pmod(F.xxhash64("value"), F.lit(5)) == 0)
    train = rows.filter("NOT held").select(array_to_vector("row").alias("features"), "label")
    if train.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=3).fit(train)
    trees = [_read_tree(iter(t.toDebugString.splitlines()[1:])) for t in model.trees]
    boosted = BoostedTrees(trees, list(model.treeWeights), {})
    held = [(r["kind"], boosted.score(r["row"]), r["label"]) for r in rows.filter("held").select("kind", "row", "label").collect()]
    for kind in KINDS:
        own = sorted([(score, label) for k, score, label in held if k == kind], reverse=True)
        right = np.cumsum([label for _, label in own]) / np.arange(1, len(own) + 1)
        good = [score for i, (score, _) in enumerate(own) if right[i] >= precision and (i + 1 == len(own) or own[i + 1][0] < score)]
        boosted.thresholds[kind] = min(good, default=2.0)
    return boosted


def choose_spans(text: str, trees: BoostedTrees | None) -> tuple[list[Span], list[Span]]:
    """Exact spans, and all spans: the exact ones and accepted candidates that overlap nothing chosen before them."""
    exact = exact_spans(text)
    chosen = list(exact)
    if trees:
        taken = _Cover(exact)
        scored = [(trees.score(features(text, s)), s) for s in loose_spans(text) if not taken.meets(s) and not _refuted(text, s)]
        for score, span in sorted(scored, key=lambda x: (-x[0], _order(x[1]))):
            if score >= trees.thresholds[span.kind] and not taken.meets(span):
                chosen.append(span)
                taken.add(span)
    return exact, sorted(chosen, key=_order)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; spans that overlap become one."""
    out, done = [], 0
    for span in spans:
        if span.end > done:
            if span.start >= done:
                out += [text[done:span.start], f"<{span.kind.upper()}>"]
            done = span.end
    return "".join(out) + text[done:]


def learn_trees(docs: DataFrame, text_column: str = "text") -> BoostedTrees | None:
    """Trees trained on at most ``TRAINING_CANDIDATES`` candidates of the texts, chosen by hash."""
    ship_package(docs.sparkSession)
    candidates = _candidates(docs.select(F.col(text_column).alias("text")))
    return train_trees(freeze(candidates.orderBy(F.xxhash64("value", "row"), "value").limit(TRAINING_CANDIDATES)))


def find_personal_data(docs: DataFrame, trees: BoostedTrees | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every text and the text without it.

    Returns one row per input row: ``row`` (struct: the input row), ``exact``
    and ``spans`` (arrays of kind, start and end in code points, end exclusive)
    and ``redacted``. ``spans`` holds all exact spans and what the trees add;
    without trees the two are equal. Null and empty texts have no spans; a null
    text stays null.
    """
    ship_package(docs.sparkSession)
    span_type = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("exact", span_type), T.StructField("spans", span_type),
                           T.StructField("redacted", T.StringType())])
    arrow_spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            chosen = [choose_spans(t or "", trees) for t in texts]
            spans = [pa.array([[s._asdict() for s in c[k]] for c in chosen], arrow_spans) for k in (0, 1)]
            redacted = [t if not t or not c[1] else redact(t, c[1]) for t, c in zip(texts, chosen)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *spans, pa.array(redacted, pa.string())], names=schema.names)

    return docs.select(F.struct("*").alias("row"), F.col(text_column)).mapInArrow(find, schema)
