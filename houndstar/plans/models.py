"""The five models of the breed star schema.

raw table ──> staging (latest row per breed, cleaned and parsed)
staging ──> family-friendly scores ──┐
staging ─────────────────────────────┴─> breed dimension
staging ──> breed metrics fact
staging ──> temperament bridge

Each model is a plain DataFrame -> DataFrame function; they compose with
``DataFrame.transform`` and are planned by Catalyst as one query per mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houndstar.functions.ranges import (
    band_at_least,
    bucket_below,
    midpoint,
    range_max,
    range_min,
    threshold_flag,
    unit_range_max,
)
from houndstar.functions.text import blank_to_null, title_case
from houndstar.operators.dedup import latest_per_key
from houndstar.operators.projection import explode_tags
from houndstar.operators.scoring import lexicon_score_columns

# Columns of the raw table in the loader's order, with their types.
RAW_SCHEMA = [
    ("weight__imperial", "string"), ("weight__metric", "string"),
    ("height__imperial", "string"), ("height__metric", "string"),
    ("id", "bigint"), ("name", "string"), ("breed_group", "string"), ("bred_for", "string"),
    ("life_span", "string"), ("temperament", "string"), ("origin", "string"),
    ("reference_image_id", "string"), ("_dlt_load_id", "string"), ("_dlt_id", "string"),
    ("country_code", "string"), ("description", "string"), ("history", "string"),
]
RAW_COLUMNS = [c for c, _ in RAW_SCHEMA]
LINEAGE_COLUMNS = ["_dlt_load_id", "_dlt_id"]
CONTENT_COLUMNS = [c for c in RAW_COLUMNS if c not in LINEAGE_COLUMNS]
RAW_TEXT_COLUMNS = [c for c, t in RAW_SCHEMA if t == "string" and c not in LINEAGE_COLUMNS]

# Family-friendly lexicon: rewarded and penalised temperament terms with weights.
FAMILY_FRIENDLY_TERMS = [
    ("gentle", 3), ("patient", 3), ("tolerant", 3), ("loving", 3), ("affectionate", 3),
    ("friendly", 3), ("sweet-tempered", 3), ("familial", 3),
    ("playful", 2), ("loyal", 2), ("devoted", 2), ("trustworthy", 2), ("calm", 2),
    ("easygoing", 2), ("adaptable", 2), ("sociable", 2), ("good-natured", 2),
    ("even tempered", 2), ("good-tempered", 2), ("cheerful", 2), ("merry", 2), ("happy", 2),
    ("joyful", 2), ("people-oriented", 2), ("companionable", 2),
    ("intelligent", 1), ("trainable", 1), ("obedient", 1), ("responsive", 1), ("reliable", 1),
    ("stable", 1),
    ("independent", -1), ("stubborn", -1), ("willful", -1), ("strong willed", -1),
    ("territorial", -2), ("suspicious", -2), ("aloof", -2),
    ("dominant", -3), ("fierce", -3),
    ("aggressive", -5),
]

# Score bands, highest first: inclusive floors and their category labels.
CATEGORY_FLOORS = [6, 3, 0]
CATEGORIES = ["highly_family_friendly", "family_friendly", "moderately_suitable", "less_suitable"]
FAMILY_FRIENDLY_AT = 3
# Weight classes by midpoint in kg: exclusive upper bounds and labels; the last
# label also takes unknown weights.
WEIGHT_BOUNDS = [10, 25, 45]
WEIGHT_CLASSES = ["Small (<10kg)", "Medium (10-25kg)", "Large (25-45kg)", "Giant (>45kg)"]

STAGING_COLUMNS = [
    "breed_id", "breed_name", "breed_group", "bred_for", "origin", "country_code", "temperament",
    "description", "history", "weight_metric_raw", "weight_imperial_raw", "weight_kg_min",
    "weight_kg_max", "height_metric_raw", "height_imperial_raw", "height_cm_min", "height_cm_max",
    "life_span_raw", "life_span_years_min", "life_span_years_max", "reference_image_id",
    "_dlt_load_id", "_dlt_id",
]
SCORE_COLUMNS = [
    "breed_id", "breed_name", "temperament", "positive_score", "negative_score",
    "family_friendly_score", "is_family_friendly", "family_friendly_category",
]
DIMENSION_COLUMNS = [
    "breed_id", "breed_name", "breed_group", "bred_for", "origin", "country_code", "description",
    "history", "family_friendly_score", "is_family_friendly", "family_friendly_category",
    "weight_class", "reference_image_id",
]
FACT_COLUMNS = [
    "breed_id", "life_span_years_min", "life_span_years_max", "life_span_years_avg",
    "weight_kg_min", "weight_kg_max", "weight_kg_avg", "height_cm_min", "height_cm_max", "height_cm_avg",
]
BRIDGE_COLUMNS = ["breed_id", "temperament"]


def clean_raw_rows(raw: DataFrame) -> DataFrame:
    """Staging's cleaning and parsing applied row by row (no deduplication)."""
    c = {name: blank_to_null(name) for name in RAW_TEXT_COLUMNS}
    return raw.select(
        F.col("id").alias("breed_id"),
        c["name"].alias("breed_name"),
        c["breed_group"].alias("breed_group"),
        c["bred_for"].alias("bred_for"),
        c["origin"].alias("origin"),
        c["country_code"].alias("country_code"),
        c["temperament"].alias("temperament"),
        c["description"].alias("description"),
        c["history"].alias("history"),
        c["weight__metric"].alias("weight_metric_raw"),
        c["weight__imperial"].alias("weight_imperial_raw"),
        range_min(c["weight__metric"]).alias("weight_kg_min"),
        range_max(c["weight__metric"]).alias("weight_kg_max"),
        c["height__metric"].alias("height_metric_raw"),
        c["height__imperial"].alias("height_imperial_raw"),
        range_min(c["height__metric"]).alias("height_cm_min"),
        range_max(c["height__metric"]).alias("height_cm_max"),
        c["life_span"].alias("life_span_raw"),
        range_min(c["life_span"]).alias("life_span_years_min"),
        unit_range_max(c["life_span"]).alias("life_span_years_max"),
        c["reference_image_id"].alias("reference_image_id"),
        F.col("_dlt_load_id"),
        F.col("_dlt_id"),
    )


def staging_model(raw: DataFrame) -> DataFrame:
    """Latest raw row per breed id, cleaned and parsed.

    The newest load id wins, then the greatest row id, both compared as text;
    NULL ids form one group. Deduplication runs before any parsing, so only
    surviving rows are cleaned.
    """
    latest = latest_per_key(raw.select(*RAW_COLUMNS), ["id"], ["_dlt_load_id", "_dlt_id"])
    return clean_raw_rows(latest)


def score_columns(temperament, breed_id=None):
    """(positive, negative) lexicon scores; a NULL breed id scores 0 and 0."""
    positive, negative = lexicon_score_columns(temperament, FAMILY_FRIENDLY_TERMS)
    if breed_id is not None:
        zero = F.lit(0).cast("bigint")
        positive = F.when(F.col(breed_id).isNull(), zero).otherwise(positive)
        negative = F.when(F.col(breed_id).isNull(), zero).otherwise(negative)
    return positive, negative


def category_of(score) -> "F.Column":
    return band_at_least(score, CATEGORY_FLOORS, CATEGORIES)


def score_model(stg: DataFrame) -> DataFrame:
    """Family-friendly scores of every staged breed, computed row by row.

    Equivalent to matching the lexicon with a join and summing per breed, but
    with no join and no shuffle.
    """
    positive, negative = score_columns("temperament", "breed_id")
    scored = stg.select("breed_id", "breed_name", "temperament",
                        positive.alias("positive_score"), negative.alias("negative_score"))
    total = F.col("positive_score") + F.col("negative_score")
    return scored.select(
        "breed_id", "breed_name", "temperament", "positive_score", "negative_score",
        total.alias("family_friendly_score"),
        threshold_flag(total, FAMILY_FRIENDLY_AT).alias("is_family_friendly"),
        category_of(total).alias("family_friendly_category"),
    )


def weight_class(weight_avg) -> "F.Column":
    return bucket_below(weight_avg, WEIGHT_BOUNDS, WEIGHT_CLASSES)


def dimension_model(stg: DataFrame, scores: DataFrame) -> DataFrame:
    """Breed dimension: staging's descriptive columns, scores and weight class.

    Scores join on equal non-NULL breed ids, so the NULL-id row gets NULL
    scores. Both inputs come from the same staging plan and are keyed by
    breed id; when ``scores`` is derived from ``stg`` row by row the join is
    replaced by the same projection (see ``dimension_from_staging``).
    """
    s = scores.select(
        F.col("breed_id").alias("__sid"), "family_friendly_score", "is_family_friendly", "family_friendly_category"
    )
    joined = stg.join(s, stg["breed_id"] == s["__sid"], "left")
    return joined.select(
        "breed_id", "breed_name", "breed_group", "bred_for", "origin", "country_code", "description", "history",
        "family_friendly_score", "is_family_friendly", "family_friendly_category",
        weight_class(midpoint("weight_kg_min", "weight_kg_max")).alias("weight_class"),
        "reference_image_id",
    )


POSITIVE, NEGATIVE = "__positive_score", "__negative_score"


def with_scores(stg: DataFrame, temperament: str = "temperament") -> DataFrame:
    """Add the two lexicon sums as columns, computed once per row.

    Score, flag and category are then cheap expressions over these columns,
    so the 41 substring tests are not repeated inside every derived column.
    """
    positive, negative = score_columns(temperament)
    return stg.withColumns({POSITIVE: positive, NEGATIVE: negative})


def _total():
    return F.col(POSITIVE) + F.col(NEGATIVE)


def dimension_exprs() -> list:
    """The breed dimension's columns as expressions over staging with scores added.

    Scores are a row-wise function of staging, so the dimension needs no join:
    the NULL-id row keeps NULL scores, exactly as the left join would give.
    """
    has_id = F.col("breed_id").isNotNull()
    return [
        F.col("breed_id"), F.col("breed_name"), F.col("breed_group"), F.col("bred_for"), F.col("origin"),
        F.col("country_code"), F.col("description"), F.col("history"),
        F.when(has_id, _total()).alias("family_friendly_score"),
        F.when(has_id, threshold_flag(_total(), FAMILY_FRIENDLY_AT)).alias("is_family_friendly"),
        F.when(has_id, category_of(_total())).alias("family_friendly_category"),
        weight_class(midpoint("weight_kg_min", "weight_kg_max")).alias("weight_class"),
        F.col("reference_image_id"),
    ]


def family_friendly_flag():
    """The dimension's is_family_friendly over staging with scores added."""
    return F.when(F.col("breed_id").isNotNull(),
                  threshold_flag(_total(), FAMILY_FRIENDLY_AT)).alias("is_family_friendly")


def fact_exprs(with_key: bool = True) -> list:
    """The fact table's columns as expressions over one staging row."""
    cols = [
        F.col("life_span_years_min"), F.col("life_span_years_max"),
        midpoint("life_span_years_min", "life_span_years_max").alias("life_span_years_avg"),
        F.col("weight_kg_min"), F.col("weight_kg_max"),
        midpoint("weight_kg_min", "weight_kg_max").alias("weight_kg_avg"),
        F.col("height_cm_min"), F.col("height_cm_max"),
        midpoint("height_cm_min", "height_cm_max").alias("height_cm_avg"),
    ]
    return ([F.col("breed_id")] if with_key else []) + cols


def dimension_from_staging(stg: DataFrame) -> DataFrame:
    """The breed dimension computed in one pass over staging, without a join."""
    return with_scores(stg).select(*dimension_exprs())


def fact_model(stg: DataFrame) -> DataFrame:
    """Minimum, maximum and midpoint of life span, weight and height per breed."""
    return stg.select(*fact_exprs())


def dimension_with_fact(stg: DataFrame) -> DataFrame:
    """Dimension and fact joined on equal non-NULL breed id, in one projection.

    Staging rows are unique by breed id and both marts are row-wise
    projections of them, so the join of the two marts is a single select over
    staging: no join, no second deduplication, no extra shuffle.
    """
    keyed = with_scores(stg.where(F.col("breed_id").isNotNull()))
    return keyed.select(*dimension_exprs(), *fact_exprs(with_key=False))


def bridge_model(stg: DataFrame) -> DataFrame:
    """One title-cased temperament trait per row; repeats within a breed kept."""
    return explode_tags(stg, "breed_id", "temperament", ",", transform=title_case)
