"""Edge cases of parsing, scoring, title case and deduplication on small made-up rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from houndstar.functions.ranges import midpoint, range_max, range_min, unit_range_max
from houndstar.functions.text import blank_to_null, title_case
from houndstar.operators.dedup import latest_per_key
from houndstar.operators.scoring import lexicon_table_score
from houndstar.plans import models

# Made-up measurement, temperament and lineage values for the tests below.
WEIGHTS = [
    ("3 - 6", 3, 6, 4.5, "Small (<10kg)"), (" 7 ", 7, 7, 7.0, "Small (<10kg)"),
    ("9 - 11", 9, 11, 10.0, "Medium (10-25kg)"), ("20 - 30", 20, 30, 25.0, "Large (25-45kg)"),
    ("40 - 50", 40, 50, 45.0, "Giant (>45kg)"), ("22.5 - 27.5", 22, 5, 13.5, "Medium (10-25kg)"),
    ("NaN - 8", None, 8, None, "Giant (>45kg)"), ("3 - 6 kg", 3, None, None, "Giant (>45kg)"),
    ("", None, None, None, "Giant (>45kg)"), (None, None, None, None, "Giant (>45kg)"),
    ("3 – 6", 3, 6, 4.5, "Small (<10kg)"), ("\u00a0\t3-6\n", 3, 6, 4.5, "Small (<10kg)"),
    ("99999999999999999999 - 1", None, 1, None, "Giant (>45kg)"),
]

LIFE_SPANS = [
    ("10 - 12 years", 10, 12), ("12 years", 12, 12), ("10 – 13 Years", 10, 13), ("10 - 12", 10, None),
    ("10 - 12 YEARS", 10, None), ("10 years - 12 years", 10, 10), ("10-12 yrs", 10, None), ("", None, None),
    ("8 - 9 year", 8, 9), ("7\tyears", 7, 7),
]

TRAITS = [
    ("Gentle, Friendly", 6, 0, "highly_family_friendly", ["Gentle", "Friendly"]),
    ("Loyal, Intelligent, Playful", 5, 0, "family_friendly", ["Loyal", "Intelligent", "Playful"]),
    ("Unfriendly", 3, 0, "family_friendly", ["Unfriendly"]),
    ("calm, Calm", 2, 0, "moderately_suitable", ["Calm", "Calm"]),
    ("Even-tempered", 0, 0, "moderately_suitable", ["Even-Tempered"]),
    ("sweet-tempered, , Aloof,", 3, -2, "moderately_suitable", ["Sweet-Tempered", "Aloof"]),
    ("Stubborn", 0, -1, "less_suitable", ["Stubborn"]),
    ("Aggressive, Dominant, Loyal", 2, -8, "less_suitable", ["Aggressive", "Dominant", "Loyal"]),
    (None, 0, 0, "moderately_suitable", []),
    ("GENTLE\u00a0,  shepherd's friend ", 3, 0, "family_friendly", ["Gentle", "Shepherd's Friend"]),
]


def test_weight_ranges_and_classes(spark):
    df = spark.createDataFrame([(w[0],) for w in WEIGHTS], "w string")
    c = blank_to_null("w")
    out = df.select("w", range_min(c).alias("lo"), range_max(c).alias("hi"))
    out = out.select("w", "lo", "hi", midpoint("lo", "hi").alias("mid"), models.weight_class(midpoint("lo", "hi")).alias("cls"))
    got = {r.w: (r.lo, r.hi, r.mid, r.cls) for r in out.collect()}
    for w, lo, hi, mid, cls in WEIGHTS:
        assert got[w] == (lo, hi, mid, cls), w


def test_life_spans(spark):
    df = spark.createDataFrame([(x[0],) for x in LIFE_SPANS], "s string")
    c = blank_to_null("s")
    got = {r.s: (r.lo, r.hi) for r in df.select("s", range_min(c).alias("lo"), unit_range_max(c).alias("hi")).collect()}
    for s, lo, hi in LIFE_SPANS:
        assert got[s] == (lo, hi), s


def _staged(spark, temperaments, with_null_id=False):
    rows = [(i + 1, t) for i, t in enumerate(temperaments)]
    if with_null_id:
        rows.append((None, "Gentle"))
    return spark.createDataFrame(rows, "breed_id bigint, temperament string").withColumn(
        "breed_name", F.lit("n"))


def test_scores_and_bridge(spark):
    stg = _staged(spark, [t[0] for t in TRAITS], with_null_id=True)
    scores = {r.breed_id: r for r in models.score_model(stg).collect()}
    bridge = {}
    for r in models.bridge_model(stg).collect():
        bridge.setdefault(r.breed_id, []).append(r.temperament)
    for i, (_, pos, neg, cat, items) in enumerate(TRAITS):
        r = scores[i + 1]
        assert (r.positive_score, r.negative_score, r.family_friendly_category) == (pos, neg, cat)
        assert r.is_family_friendly == (pos + neg >= 3)
        assert sorted(bridge.get(i + 1, [])) == sorted(items)
    null_row = scores[None]
    assert (null_row.positive_score, null_row.negative_score) == (0, 0)


def test_table_lexicon_agrees_with_row_wise_score(spark):
    stg = _staged(spark, [t[0] for t in TRAITS] + ["Even Tempered, patient, PATIENT"])
    lexicon = spark.createDataFrame(models.FAMILY_FRIENDLY_TERMS, "term string, weight bigint")
    joined = {r.breed_id: (r.positive_score, r.negative_score) for r in
              lexicon_table_score(stg, "breed_id", "temperament", lexicon).collect()}
    rowwise = {r.breed_id: (r.positive_score, r.negative_score) for r in models.score_model(stg).collect()}
    assert joined == rowwise


def test_title_case(spark):
    cases = {"sweet-tempered": "Sweet-Tempered", "GENTLE": "Gentle", "shepherd's": "Shepherd's",
             "a/b(c)d": "A/B(C)D", "élan vital": "Élan Vital", "x\ty": "X\tY"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r.s: r.t for r in df.select("s", title_case("s").alias("t")).collect()} == cases


DEDUP = [
    (1, "100", "z", "Old"), (1, "200", "a", None),
    (2, "200", "a", "A"), (2, "200", "b", "B"),
    (3, "999", "a", "A"), (3, "1000", "a", "B"),
    (None, "100", "a", "A"), (None, "200", "a", "B"),
]


def test_latest_per_key_examples(spark):
    df = spark.createDataFrame(DEDUP, "id bigint, load string, row string, name string")
    got = {r.id: (r.load, r.row, r.name) for r in latest_per_key(df, ["id"], ["load", "row"]).collect()}
    assert got == {1: ("200", "a", None), 2: ("200", "b", "B"), 3: ("999", "a", "A"), None: ("200", "a", "B")}


rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["1", "10", "2", "9", "99"]),
              st.text("abc", min_size=1, max_size=2)),
    min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1], r[2]))


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_latest_per_key_is_idempotent_and_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "id bigint, load string, row string")
    once = latest_per_key(df.repartition(parts), ["id"], ["load", "row"])
    twice = latest_per_key(once.repartition(parts + 1), ["id"], ["load", "row"])
    want = {}
    for i, load, row in rows:
        if i not in want or (load, row) > want[i]:
            want[i] = (load, row)
    assert {r.id: (r.load, r.row) for r in once.collect()} == want
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, sf001):
    from houndstar.plans import dashboard, star
    stg_plan = _plan(star.stg_breeds(spark, sf001))
    assert "WindowGroupLimit" in stg_plan and "Partial" in stg_plan
    score_plan = _plan(models.score_model(star.stg_breeds(spark, sf001)))
    assert score_plan.count("Exchange") == 1  # only the deduplication shuffles
    for df in (star.dim_breed(spark, sf001), dashboard.trait_pair_counts(spark, sf001),
               dashboard.temperament_frequency(spark, sf001)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("text", ["   ", "\t", "\u00a0", "\u3000x\u2029"])
def test_blank_to_null_strips_unicode_white_space(spark, text):
    got = spark.createDataFrame([(text,)], "s string").select(blank_to_null("s").alias("c")).first().c
    assert got == (text.strip() or None)


def test_table_lexicon_with_short_terms_equals_row_wise_score(spark, sf001):
    from houndstar.operators.scoring import lexicon_score_columns
    from houndstar.plans import star
    stg = star.stg_breeds(spark, sf001)
    # Made-up terms of one and two characters besides the long ones.
    terms = models.FAMILY_FRIENDLY_TERMS + [("al", 1), ("e", -1), ("ty", 2)]
    lexicon = spark.createDataFrame(terms, "term string, weight bigint")
    joined = sorted(map(tuple, lexicon_table_score(stg, "breed_id", "temperament", lexicon).collect()), key=repr)
    positive, negative = lexicon_score_columns("temperament", terms)
    rowwise = stg.select("breed_id", positive.alias("p"), negative.alias("n")).selectExpr("*", "p + n")
    assert joined == sorted(map(tuple, rowwise.collect()), key=repr)


def test_projection_helpers(spark):
    from houndstar.operators.projection import blank_to_null_columns, explode_tags, filter_present, project_rename
    df = spark.createDataFrame([(1, " a ", "x, ,y"), (2, "", None)], "k bigint, s string, t string")
    assert project_rename(df, {"s": "name"}, drop=["t"]).columns == ["k", "name"]
    cleaned = {r.k: r.s for r in blank_to_null_columns(df).collect()}
    assert cleaned == {1: "a", 2: None}
    assert filter_present(df, "s").count() == 1
    assert sorted(tuple(r) for r in explode_tags(df, "k", "t").collect()) == [(1, "x"), (1, "y")]
