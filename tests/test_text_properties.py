"""Text and range functions equal plain Python versions on random strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from houndstar.functions.ranges import range_max, range_min, unit_range_max
from houndstar.functions.text import (
    UNICODE_WHITESPACE,
    WORD_BREAK_PUNCTUATION,
    blank_to_null,
    split_items,
    title_case,
)

# Made-up text drawn from letters, digits, several kinds of white space and punctuation.
ALPHABET = "aBcDeéÉ 7319-.,'/\t\n\u00a0\u2009\u3000xyZyears kg"
texts = st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=25)


def py_blank_to_null(s):
    t = s.strip(UNICODE_WHITESPACE)
    return t or None


def py_title(s):
    breaks = set(UNICODE_WHITESPACE + WORD_BREAK_PUNCTUATION)
    out = []
    for i, ch in enumerate(s):
        out.append(ch.upper() if i == 0 or s[i - 1] in breaks else ch.lower())
    return "".join(out)


def py_int(m):
    if not m:
        return None
    v = int(m.group(1))
    return v if v < 2**63 else None


@settings(max_examples=10, deadline=None)
@given(values=texts)
def test_cleaning_and_title_case(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: (r.c, r.t, r.items) for r in df.select(
        "i", blank_to_null("s").alias("c"), title_case("s").alias("t"), split_items("s").alias("items")).collect()}
    for i, v in enumerate(values):
        items = [x.strip(UNICODE_WHITESPACE) for x in v.split(",")]
        assert got[i] == (py_blank_to_null(v), py_title(v), [x for x in items if x]), repr(v)


@settings(max_examples=10, deadline=None)
@given(values=texts)
def test_range_parsing(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    c = blank_to_null("s")
    got = {r.i: (r.lo, r.hi, r.years) for r in df.select(
        "i", range_min(c).alias("lo"), range_max(c).alias("hi"), unit_range_max(c).alias("years")).collect()}
    for i, v in enumerate(values):
        t = py_blank_to_null(v) or ""
        want = (py_int(re.match(r"([0-9]+)", t)), py_int(re.search(r"([0-9]+)\Z", t)),
                py_int(re.search(r"([0-9]+)[ \t\n\x0b\f\r]*(?:years?|Years)", t)))
        assert got[i] == want, repr(v)
