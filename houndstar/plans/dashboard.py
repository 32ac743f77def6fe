"""Dashboard queries over the breed marts.

The dimension, fact and bridge are all row-wise projections of the staging
rows, which are unique by breed id. Joins between the marts on breed id are
therefore written as projections of staging: each query scans the raw table
once, shuffles once to keep the latest row per breed, and aggregates with
partial (map-side) aggregation after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houndstar.functions.text import split_items, title_case
from houndstar.operators.projection import preview
from houndstar.operators.ranking import top_k
from houndstar.plans import models
from houndstar.plans.star import breeds_with_metrics, stg_breeds

TRAIT_PARAMETER = "Loyal"
SEARCH_PARAMETER = "hound"


def longest_lived_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest-lived breeds with their weight class (ties by lower id)."""
    df = breeds_with_metrics(spark, data_dir).where(F.col("life_span_years_avg").isNotNull())
    ranked = top_k(df, [F.col("life_span_years_avg").desc(), F.col("breed_id").asc()], 10)
    return ranked.select("rank", "breed_id", "breed_name", "life_span_years_avg", "weight_class")


def heaviest_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest breeds by weight midpoint, with height and life span."""
    df = breeds_with_metrics(spark, data_dir).where(F.col("weight_kg_avg").isNotNull())
    ranked = top_k(df, [F.col("weight_kg_avg").desc(), F.col("breed_id").asc()], 10)
    return ranked.select("rank", "breed_id", "breed_name", "weight_kg_avg", "height_cm_avg", "life_span_years_avg")


def _dimension(spark: SparkSession, data_dir: str, with_id: bool = True) -> DataFrame:
    dim = models.dimension_from_staging(stg_breeds(spark, data_dir))
    return dim.where(F.col("breed_id").isNotNull()) if with_id else dim


def most_family_friendly_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten breeds with the highest family-friendly score."""
    ranked = top_k(_dimension(spark, data_dir), [F.col("family_friendly_score").desc(), F.col("breed_id").asc()], 10)
    return ranked.select("rank", "breed_id", "breed_name", "family_friendly_score",
                         "family_friendly_category", "weight_class")


def weight_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds per weight class, overall and among family-friendly breeds."""
    return _dimension(spark, data_dir).groupBy("weight_class").agg(
        F.count(F.lit(1)).alias("n_breeds"),
        F.count_if(F.col("is_family_friendly")).alias("n_family_friendly"),
    )


def bridge_with_flag(stg: DataFrame) -> DataFrame:
    """Bridge rows of breeds with an id, each with its breed's family-friendly flag."""
    keyed = models.with_scores(stg.where(F.col("breed_id").isNotNull() & F.col("temperament").isNotNull()))
    flag = models.family_friendly_flag()
    return keyed.select("breed_id", flag, F.explode(split_items("temperament")).alias("item")).select(
        "breed_id", "is_family_friendly", title_case("item").alias("temperament"))


def temperament_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds per temperament trait, and how many of them are family friendly."""
    pairs = bridge_with_flag(stg_breeds(spark, data_dir)).dropDuplicates(["breed_id", "temperament"])
    return pairs.groupBy("temperament").agg(
        F.count(F.lit(1)).alias("n_breeds"),
        F.count_if(F.col("is_family_friendly")).alias("n_family_friendly"),
    )


def weight_vs_lifespan_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds with life-span midpoint in 10..15 years and weight midpoint in 10..35 kg."""
    df = breeds_with_metrics(spark, data_dir).where(
        F.col("life_span_years_avg").between(10, 15) & F.col("weight_kg_avg").between(10, 35))
    return df.select("breed_id", "breed_name", "weight_kg_avg", "life_span_years_avg", "weight_class",
                     "family_friendly_score")


def breeds_with_trait_value(stg: DataFrame, trait: str) -> DataFrame:
    """Breeds with an id having ``trait`` among their title-cased bridge values.

    Checked row by row on the staged temperament, so no join with the bridge
    is needed and a breed with the trait twice appears once.
    """
    keyed = stg.where(F.col("breed_id").isNotNull())
    has = F.exists(split_items("temperament"), lambda x: title_case(x) == F.lit(trait))
    return models.with_scores(keyed.where(F.coalesce(has, F.lit(False)))).select(*models.dimension_exprs()).select(
        "breed_id", "breed_name", "family_friendly_category", "weight_class")


def breeds_with_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds that have the temperament trait 'Loyal'."""
    return breeds_with_trait_value(stg_breeds(spark, data_dir), TRAIT_PARAMETER)


def trait_pairs(stg: DataFrame) -> DataFrame:
    """Counts of unordered pairs of distinct traits that occur in the same breed.

    Pairs are generated inside each breed's own bounded trait list (one text
    field), never by joining rows, and counted with partial aggregation.
    """
    keyed = stg.where(F.col("breed_id").isNotNull() & F.col("temperament").isNotNull())
    traits = F.array_sort(F.array_distinct(F.transform(split_items("temperament"), lambda x: title_case(x))))
    # One row per first trait, then one per pair, so that no row holds all pairs of a breed.
    firsts = keyed.select(traits.alias("t")).select("t", F.posexplode("t").alias("i", "trait_a"))
    pairs = firsts.select("trait_a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("trait_b"))
    return pairs.groupBy("trait_a", "trait_b").agg(F.count(F.lit(1)).alias("n_breeds"))


def trait_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two temperament traits occur together in the same breed."""
    return trait_pairs(stg_breeds(spark, data_dir))


def breed_lookup_text(stg: DataFrame, search: str) -> DataFrame:
    """Dimension rows whose lower-cased name contains the lower-cased search text."""
    dim = models.dimension_from_staging(stg)
    hit = F.lower(F.col("breed_name")).contains(F.lower(F.lit(search)))
    return dim.where(hit).select("breed_id", "breed_name", "breed_group", "weight_class", "family_friendly_category")


def breed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds whose name contains 'hound', ignoring case."""
    return breed_lookup_text(stg_breeds(spark, data_dir), SEARCH_PARAMETER)


def score_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds per family-friendly category with mean, minimum and maximum score."""
    return _dimension(spark, data_dir).groupBy("family_friendly_category").agg(
        F.count(F.lit(1)).alias("n_breeds"),
        F.avg(F.col("family_friendly_score").cast("double")).alias("avg_score"),
        F.min("family_friendly_score").alias("min_score"),
        F.max("family_friendly_score").alias("max_score"),
    )


def breed_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per breed group: breeds, mean weight and life span, share family friendly."""
    return breeds_with_metrics(spark, data_dir).groupBy("breed_group").agg(
        F.count(F.lit(1)).alias("n_breeds"),
        F.avg("weight_kg_avg").alias("avg_weight_kg"),
        F.avg("life_span_years_avg").alias("avg_life_span_years"),
        (F.count_if(F.col("is_family_friendly")) / F.count(F.lit(1))).alias("share_family_friendly"),
    )


def origin_country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin country code: breeds, family-friendly breeds and mean life span."""
    return breeds_with_metrics(spark, data_dir).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_breeds"),
        F.count_if(F.col("is_family_friendly")).alias("n_family_friendly"),
        F.avg("life_span_years_avg").alias("avg_life_span_years"),
    )


def weight_class_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds by breed group and weight class, combinations that occur."""
    return _dimension(spark, data_dir).groupBy("breed_group", "weight_class").agg(
        F.count(F.lit(1)).alias("n_breeds"))


def term_hit_counts(stg: DataFrame, pairs) -> DataFrame:
    """Per lexicon term, the staged breeds with an id whose temperament contains it.

    One pass with one counter per term; the single result row is unpivoted.
    """
    lowered = F.lower(F.col("temperament"))
    keyed = stg.where(F.col("breed_id").isNotNull())
    counts = keyed.agg(*[F.count_if(F.coalesce(lowered.contains(F.lit(t)), F.lit(False))).alias(f"t{i}")
                         for i, (t, _) in enumerate(pairs)])
    terms = F.array(*[F.struct(F.lit(t).alias("term"), F.lit(int(w)).cast("bigint").alias("weight"),
                               F.col(f"t{i}").alias("n_breeds")) for i, (t, w) in enumerate(pairs)])
    return counts.select(F.inline(terms))


def lexicon_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many staged breeds each family-friendly lexicon term matched."""
    return term_hit_counts(stg_breeds(spark, data_dir), models.FAMILY_FRIENDLY_TERMS)


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the breed dimension in breed-id order: a quick look at the mart."""
    return preview(models.dimension_from_staging(stg_breeds(spark, data_dir)), ["breed_id"], n=10)
