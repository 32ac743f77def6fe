"""Findings about the breeds as a whole, and the wide table behind the dashboard."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houndstar.functions.ranges import midpoint, range_max, range_min
from houndstar.functions.text import split_items, title_case
from houndstar.operators.scoring import lexicon_table_score
from houndstar.plans import models
from houndstar.plans.duckdb_sql import DIM_BREED, DIM_TEMPERAMENTS, FACT_BREED_METRICS, FAMILY_FRIENDLY_SCORES, STG_BREEDS, TRAIT_LEXICON_SCORE
from houndstar.plans.star import raw_table, stg_breeds
from houndstar.plans.suite import build_models
from houndstar.session import checkpoint_dir, freeze
from houndstar.sources.tables import read_table, scratch_path

#: A combination counts if so many breeds share it, and at least one in so many of those with traits.
LEAST_BREEDS, LEAST_SHARE = 2, 1000
#: Breeds with up to so many traits are found by their combinations of traits.
MOST_TRAITS = 10
KG_PER_POUND = 0.45359237
#: The dashboard table has one file per so many rows, and at least so many files.
ROWS_PER_FILE, LEAST_FILES = 1_000_000, 16
#: Each measure is cut into so many equally full ranges (a power of two) to order the dashboard table.
RANGES = 16
DASHBOARD_COLUMNS = ["breed_id", "breed_name", "breed_group", "origin", "country_code", "weight_class", "weight_kg_avg", "height_cm_avg",
                     "life_span_years_avg", "family_friendly_score", "is_family_friendly", "family_friendly_category", "traits"]


def distinct_traits() -> Column:
    """A staged breed's distinct traits in ascending order; empty without any."""
    traits = F.array_sort(F.array_distinct(F.transform(split_items("temperament"), lambda t: title_case(t))))
    return F.coalesce(traits, F.array().cast("array<string>"))


def common_combinations(breeds: DataFrame) -> DataFrame:
    """Sets of three or more traits that many breeds (``traits``, ``is_family_friendly``) share.

    The sets are found by growing frequent-pattern trees. How many of a set's
    breeds are family friendly is counted where breeds and sets meet in the
    set's first two traits.
    """
    with_traits = freeze(breeds.where(F.size("traits") > 0).select("traits", "is_family_friendly"))
    n = with_traits.count()
    least = max(LEAST_BREEDS, ceil(n / LEAST_SHARE))
    if n < least:
        return breeds.sparkSession.createDataFrame([], "traits string, n_breeds bigint, n_family_friendly bigint")
    # Half a breed less, so that rounding can't raise the limit.
    found = FPGrowth(itemsCol="traits", minSupport=(least - 0.5) / n).fit(with_traits).freqItemsets
    sets = freeze(found.where(F.size("items") >= 3).select(F.array_sort("items").alias("set"), F.col("freq").alias("n_breeds")))
    firsts = with_traits.where("is_family_friendly").select("traits", F.posexplode("traits").alias("i", "a"))
    pairs = firsts.select("traits", "a", F.explode(F.slice("traits", F.col("i") + 2, F.size("traits"))).alias("b"))
    met = sets.select("set", F.col("set")[0].alias("a"), F.col("set")[1].alias("b")).join(pairs, ["a", "b"])
    friendly = met.where(F.size(F.array_except("set", "traits")) == 0).groupBy("set").agg(F.count(F.lit(1)).alias("n"))
    return sets.join(friendly, "set", "left").select(F.array_join("set", ", ").alias("traits"), "n_breeds",
                                                     F.coalesce("n", F.lit(0)).cast("bigint").alias("n_family_friendly"))


def trait_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of three or more temperament traits that many breeds share."""
    keyed = models.with_scores(stg_breeds(spark, data_dir).where("breed_id IS NOT NULL"))
    return common_combinations(keyed.select(distinct_traits().alias("traits"), models.family_friendly_flag()))


def _subsets(traits: str) -> Column:
    """All sets of one or more of a row's traits, each in the row's order."""
    grow = lambda found, t: F.concat(found, F.transform(found, lambda s: F.array_append(s, t)))
    return F.filter(F.aggregate(traits, F.array(F.array().cast("array<string>")), grow), lambda s: F.size(s) > 0)


def _compared_pairs(asked: DataFrame, offered: DataFrame) -> DataFrame:
    """The similarity of every asked set and offered breed with a common trait; two sets meet only in their first one."""
    theirs = offered.select(F.col("traits").alias("theirs"), "offers", F.explode("traits").alias("trait"))
    common = F.array_intersect("traits", "theirs")
    met = asked.select("set_id", "traits", F.explode("traits").alias("trait")).join(theirs, "trait").where(common[0] == F.col("trait"))
    return met.select("set_id", (F.size(common) / F.size(F.array_union("traits", "theirs"))).alias("similarity"), F.explode("offers").alias("alternative_id"))


def nearest_family_friendly(breeds: DataFrame, k: int = 3) -> DataFrame:
    """For each breed that isn't family friendly, the ``k`` family-friendly ones with the most similar traits.

    Similarity is the share of common traits in all traits of both. Breeds with
    equal traits are compared once. Of all breeds that have some traits in
    common with a set, those with the fewest traits are the most similar, so
    each combination of traits offers only its first ``k`` breeds by number of
    traits and id. Breeds with more than ``MOST_TRAITS`` traits have too many
    combinations and are compared one by one.
    """
    def first(rows: DataFrame, key: str, *order) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= k)

    some = breeds.where(F.size("traits") > 0)
    others, few = some.where("NOT is_family_friendly"), F.size("traits") <= MOST_TRAITS
    offered = freeze(first(some.where("is_family_friendly"), "traits", "breed_id").groupBy("traits").agg(F.collect_list("breed_id").alias("offers")))
    asked = freeze(others.groupBy("traits").agg(F.min("breed_id").alias("set_id")))
    offers = first(offered.where(few).select(F.size("traits").alias("size"), F.explode("offers").alias("breed_id"), "traits").select(
        "size", "breed_id", F.explode(_subsets("traits")).alias("common")), "common", "size", "breed_id")
    offers = offers.groupBy("common").agg(F.collect_list(F.struct("size", "breed_id")).alias("offers"))
    met = asked.where(few).select("set_id", F.size("traits").alias("own"), F.explode(_subsets("traits")).alias("common")).join(offers, "common")
    # Dealt by set once, for the best similarity of each breed and for the best breeds.
    met = met.select("set_id", "own", F.size("common").alias("n"), "offers").repartition("set_id").select("set_id", "own", "n", F.inline("offers"))
    pairs = met.select("set_id", (F.col("n") / (F.col("own") + F.col("size") - F.col("n"))).alias("similarity"), F.col("breed_id").alias("alternative_id"))
    best = first(pairs.groupBy("set_id", "alternative_id").agg(F.max("similarity").alias("similarity")), "set_id", F.desc("similarity"), "alternative_id")
    many = _compared_pairs(asked.where(~few), offered).union(_compared_pairs(asked.where(few), offered.where(~few)))
    best = best.select("set_id", "similarity", "alternative_id").union(many)
    ranked = first(best, "set_id", F.desc("similarity"), "alternative_id")
    names = some.where("is_family_friendly").select(F.col("breed_id").alias("alternative_id"), F.col("breed_name").alias("alternative_name"))
    named = ranked.join(names, "alternative_id").join(asked, "set_id")
    return others.select("breed_id", "traits").join(named, "traits").select(
        "breed_id", F.col("rank").cast("bigint").alias("rank"), "alternative_id", "alternative_name", "similarity")


def family_friendly_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three family-friendly breeds of similar temperament for every breed that isn't family friendly."""
    keyed = models.with_scores(stg_breeds(spark, data_dir).where("breed_id IS NOT NULL"))
    return nearest_family_friendly(freeze(keyed.select("breed_id", "breed_name", distinct_traits().alias("traits"), models.family_friendly_flag())))


FAMILY_FRIENDLY_ALTERNATIVES = f"""
WITH traits AS (
  SELECT breed_id, temperament, count(*) OVER (PARTITION BY breed_id) AS n
  FROM (SELECT DISTINCT breed_id, temperament FROM ({DIM_TEMPERAMENTS}) WHERE breed_id IS NOT NULL)
), dim AS (SELECT breed_id, breed_name, is_family_friendly FROM ({DIM_BREED})
), pairs AS (
  SELECT a.breed_id, b.breed_id AS alternative_id, count(*) / (any_value(a.n) + any_value(b.n) - count(*))::DOUBLE AS similarity
  FROM traits a JOIN traits b USING (temperament)
  WHERE a.breed_id IN (SELECT breed_id FROM dim WHERE NOT is_family_friendly) AND b.breed_id IN (SELECT breed_id FROM dim WHERE is_family_friendly)
  GROUP BY a.breed_id, b.breed_id
), ranked AS (SELECT *, row_number() OVER (PARTITION BY breed_id ORDER BY similarity DESC, alternative_id) AS rank FROM pairs)
SELECT r.breed_id, rank, alternative_id, d.breed_name AS alternative_name, similarity
FROM ranked r JOIN dim d ON d.breed_id = alternative_id WHERE rank <= 3
"""


def weight_lifespan_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly weight and life span go together: correlation, and years gained per kg."""
    weight, years = F.col("weight_kg_avg"), F.col("life_span_years_avg")
    varies = lambda c: F.min(c) < F.max(c)
    known = models.fact_model(stg_breeds(spark, data_dir)).where(F.col("breed_id").isNotNull() & weight.isNotNull() & years.isNotNull())
    return known.agg(F.count(F.lit(1)).alias("n_breeds"), F.when(varies(weight) & varies(years), F.corr(weight, years)).alias("correlation"),
                     F.when(varies(weight), F.regr_slope(years, weight)).alias("years_per_kg"))


WEIGHT_LIFESPAN_CORRELATION = f"""
SELECT count(*) AS n_breeds, CASE WHEN min(w) < max(w) AND min(y) < max(y) THEN corr(w, y) END AS correlation,
       CASE WHEN min(w) < max(w) THEN regr_slope(y, w) END AS years_per_kg
FROM (SELECT weight_kg_avg AS w, life_span_years_avg AS y FROM ({FACT_BREED_METRICS}) WHERE breed_id IS NOT NULL)
WHERE w IS NOT NULL AND y IS NOT NULL
"""


def weight_class_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds whose weight class isn't the one that their imperial weight gives."""
    staged = stg_breeds(spark, data_dir).where("breed_id IS NOT NULL")
    pounds = midpoint(range_min("weight_imperial_raw"), range_max("weight_imperial_raw"))
    metric = midpoint("weight_kg_min", "weight_kg_max")
    classed = staged.select("breed_id", "breed_name", "weight_metric_raw", models.weight_class(metric).alias("weight_class"),
                            (pounds * KG_PER_POUND).alias("imperial_weight_kg"), metric.isNotNull().alias("metric_known"))
    named = classed.where("imperial_weight_kg IS NOT NULL").withColumn("imperial_class", models.weight_class(F.col("imperial_weight_kg")))
    return named.where("weight_class <> imperial_class").select(
        "breed_id", "breed_name", "weight_metric_raw", "weight_class", "imperial_class", "imperial_weight_kg", "metric_known")


WEIGHT_CLASS_AUDIT = f"""
WITH staged AS (
  SELECT breed_id, breed_name, weight_metric_raw, weight_kg_min + weight_kg_max IS NOT NULL AS metric_known,
         (TRY_CAST(nullif(regexp_extract(weight_imperial_raw, '^([0-9]+)', 1), '') AS BIGINT)
          + TRY_CAST(nullif(regexp_extract(weight_imperial_raw, '([0-9]+)$', 1), '') AS BIGINT)) / 2.0::DOUBLE * 0.45359237::DOUBLE AS imperial_weight_kg
  FROM ({STG_BREEDS}) WHERE breed_id IS NOT NULL
), classed AS (
  SELECT *, CASE WHEN imperial_weight_kg < 10 THEN 'Small (<10kg)' WHEN imperial_weight_kg < 25 THEN 'Medium (10-25kg)'
                 WHEN imperial_weight_kg < 45 THEN 'Large (25-45kg)' ELSE 'Giant (>45kg)' END AS imperial_class
  FROM staged WHERE imperial_weight_kg IS NOT NULL
)
SELECT breed_id, c.breed_name, weight_metric_raw, weight_class, imperial_class, imperial_weight_kg, metric_known
FROM classed c JOIN ({DIM_BREED}) d USING (breed_id) WHERE weight_class <> imperial_class
"""


def lexicon_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds whose family-friendly category would change with the lexicon in ``trait_weights``."""
    staged = freeze(stg_breeds(spark, data_dir).where("breed_id IS NOT NULL").select("breed_id", "breed_name", "temperament"))
    old = models.score_model(staged).select("breed_id", "breed_name", F.col("family_friendly_score").alias("old_score"),
                                            F.col("family_friendly_category").alias("old_category"))
    new = lexicon_table_score(staged, "breed_id", "temperament", read_table(spark, data_dir, "trait_weights")).select(
        "breed_id", F.col("score").alias("new_score"), models.category_of(F.col("score")).alias("new_category"))
    return old.join(new, "breed_id").where("old_category <> new_category").select(
        "breed_id", "breed_name", "old_score", "new_score", "old_category", "new_category")


LEXICON_CHANGE_IMPACT = f"""
WITH new AS (
  SELECT breed_id, score AS new_score, CASE WHEN score >= 6 THEN 'highly_family_friendly' WHEN score >= 3 THEN 'family_friendly'
         WHEN score >= 0 THEN 'moderately_suitable' ELSE 'less_suitable' END AS new_category
  FROM ({TRAIT_LEXICON_SCORE})
)
SELECT breed_id, breed_name, family_friendly_score AS old_score, new_score, family_friendly_category AS old_category, new_category
FROM ({FAMILY_FRIENDLY_SCORES}) JOIN new USING (breed_id) WHERE family_friendly_category <> new_category
"""


def _range_of(measure: str, bounds: list[float]) -> Column:
    """The number of the range that a measure falls in."""
    return sum((F.when(F.col(measure) > b, 1).otherwise(0) for b in bounds), F.lit(0))


def write_dashboard_table(staged: DataFrame, path: str) -> None:
    """Write one wide row per breed, so that a filter on weight and life span together skips most of the files.

    Both measures are cut into equally full ranges, and the bits of the two
    range numbers are interleaved: rows that are close in both stand together.
    Rows that lack a measure match no such filter and come last, by the measure
    that they lack.
    """
    keyed = models.with_scores(staged.where("breed_id IS NOT NULL"))
    wide = freeze(keyed.select(*models.dimension_exprs(), *models.fact_exprs(with_key=False), distinct_traits().alias("traits")).select(*DASHBOARD_COLUMNS))
    measures = ["weight_kg_avg", "life_span_years_avg"]
    steps = [i / RANGES for i in range(1, RANGES)]
    ranges = [_range_of(m, sorted(set(b))) for m, b in zip(measures, wide.approxQuantile(measures, steps, 0.01))]
    bits = [F.shiftleft(F.shiftright(r, i).bitwiseAND(1), 2 * i + side) for side, r in enumerate(ranges) for i in range(RANGES.bit_length() - 1)]
    files = max(LEAST_FILES, ceil(wide.count() / ROWS_PER_FILE))
    lacks = [F.col(m).isNull() for m in measures]
    placed = wide.withColumn("__place", F.when(lacks[0], RANGES**2).when(lacks[1], RANGES**2 + 1).otherwise(sum(bits[1:], bits[0])))
    placed.repartitionByRange(files, "__place", "breed_id").sortWithinPartitions("__place").drop("__place").write.mode("overwrite").parquet(path)


def dashboard_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The wide table behind the dashboard, as published."""
    path = path or scratch_path(checkpoint_dir(spark), "dashboard")
    write_dashboard_table(models.staging_model(raw_table(spark, data_dir)), path)
    return spark.read.parquet(path)


#: The tables that each model reads.
DEPENDS_ON = {"breed_raw": [], "stg_breeds": ["breed_raw"], "family_friendly_scores": ["stg_breeds"],
              "dim_breed": ["family_friendly_scores", "stg_breeds"], "fact_breed_metrics": ["stg_breeds"], "dim_temperaments": ["stg_breeds"]}


def write_catalog(tables: dict[str, DataFrame], path: str) -> None:
    """Write type, rows and nulls of every column of ``tables``, one pass over each table."""
    out = None
    for model, table in tables.items():
        row = lambda i, name, kind: F.struct(
            F.lit(i).cast("bigint").alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"),
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(f"`{name}`").isNull()).alias("n_null"))
        columns = table.agg(F.array(*[row(i, *c) for i, c in enumerate(table.dtypes, 1)]).alias("columns"))
        depends_on = F.array(*[F.lit(d) for d in DEPENDS_ON[model]]).cast("array<string>").alias("depends_on")
        some = columns.select(F.lit(model).alias("model"), F.inline("columns"), depends_on)
        out = some if out is None else out.unionByName(some)
    out.coalesce(1).write.mode("overwrite").parquet(path)


def model_catalog(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every column of the raw table and the five models: type, how well it is filled, and what its table is built from."""
    path = path or scratch_path(checkpoint_dir(spark), "catalog")
    raw = raw_table(spark, data_dir)
    write_catalog({"breed_raw": raw, **build_models(raw)}, path)
    return spark.read.parquet(path)
