"""Figures that follow the loads: each new load is added to what is stored, old loads aren't read again.

Both jobs keep tables partitioned by load id below a folder. A load is taken up
when it is new or has received rows since; its partition is then replaced, so a
run that stops midway is simply repeated.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houndstar.functions.ranges import midpoint
from houndstar.functions.text import split_items, title_case
from houndstar.plans import models
from houndstar.plans.star import raw_table
from houndstar.session import checkpoint_dir, freeze
from houndstar.sources.tables import scratch_path

WINDOW_LOADS = 30
#: Sizes of the stored sketches: about 0.4 % standard error for distinct ids, 0.5 % of rank for medians.
DISTINCT_BITS, QUANTILE_ITEMS = 16, 800
SUMMARY_SCHEMA = ("load_id string, n_rows bigint, ids binary, weights binary, life_spans binary")
LABEL_SCHEMA = "load_id string, breed_id bigint, is_family_friendly boolean, labels array<struct<chart:string,label:string>>"
DELTA_SCHEMA = "load_id string, chart string, label string, n_breeds bigint, n_family_friendly bigint, n_rows bigint"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _store(rows: DataFrame, path: str) -> None:
    """Replace the partitions of the loads that ``rows`` has."""
    (rows.repartition("load_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(path))


def _grown_loads(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Loads with their numbers of rows where these differ from the known ones."""
    counts = raw.groupBy(F.col("_dlt_load_id").alias("load_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    return freeze(counts.join(known.select("load_id", "n_rows"), ["load_id", "n_rows"], "left_anti"))


def summarize_new_loads(raw: DataFrame, store: str) -> int:
    """Store a summary of every new or grown load, reading only its own rows; returns how many there were."""
    todo = _grown_loads(raw, _stored(raw.sparkSession, store, SUMMARY_SCHEMA))
    rows = models.clean_raw_rows(raw.join(todo.select(F.col("load_id").alias("_dlt_load_id")), "_dlt_load_id", "left_semi"))
    quantiles = lambda low, high: F.kll_sketch_agg_double(midpoint(low, high), F.lit(QUANTILE_ITEMS))
    n_todo = todo.count()
    if n_todo:
        _store(rows.groupBy(F.col("_dlt_load_id").alias("load_id")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("breed_id", DISTINCT_BITS).alias("ids"),
            quantiles("weight_kg_min", "weight_kg_max").alias("weights"),
            quantiles("life_span_years_min", "life_span_years_max").alias("life_spans")), store)
    return n_todo


def drift_windows(summaries: DataFrame, n_loads: int = WINDOW_LOADS) -> DataFrame:
    """Per load, figures over it and the loads before it, from merged summaries alone."""
    # One row per load; only ids and positions are put in order, the sketches join them afterwards.
    placed = summaries.select("load_id", F.row_number().over(Window.orderBy("load_id")).alias("at"))
    ends = placed.select("load_id", F.explode(F.sequence("at", F.col("at") + n_loads - 1)).alias("at"))
    windows = ends.join(placed.withColumnRenamed("load_id", "last_load"), "at").join(summaries, "load_id")
    merged = windows.groupBy(F.col("last_load").alias("load_id")).agg(
        F.count(F.lit(1)).alias("n_loads"), F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("n_ids_approx"),
        F.kll_merge_agg_double("weights").alias("weights"), F.kll_merge_agg_double("life_spans").alias("life_spans"))
    median = lambda c: F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, F.lit(0.5)))
    return merged.select("load_id", "n_loads", "n_rows", "n_ids_approx", median("weights").alias("median_weight_kg"),
                         median("life_spans").alias("median_life_span_years"))


def feed_drift(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per load, breeds covered and median weight and life span over the last 30 loads."""
    store = store or scratch_path(checkpoint_dir(spark), "load-summaries")
    summarize_new_loads(raw_table(spark, data_dir), store)
    return drift_windows(_stored(spark, store, SUMMARY_SCHEMA))


def chart_labels(staged: DataFrame) -> DataFrame:
    """Which dashboard counts each staged row is part of: its weight class and its distinct traits."""
    label = lambda chart, x: F.struct(F.lit(chart).alias("chart"), x.alias("label"))
    traits = F.array_distinct(F.transform(split_items("temperament"), lambda t: title_case(t)))
    heavy = F.array(label("weight_class", models.weight_class(midpoint("weight_kg_min", "weight_kg_max"))))
    light = F.transform(F.coalesce(traits, F.array().cast("array<string>")), lambda t: label("temperament", t))
    return models.with_scores(staged).select(F.col("_dlt_load_id").alias("load_id"), "breed_id", models.family_friendly_flag(),
                                             F.array_sort(F.concat(heavy, light)).alias("labels"))


def count_new_loads(raw: DataFrame, store: str) -> int:
    """Bring the stored chart counts up to date; returns the number of new or grown loads.

    Every load keeps the breeds whose labels it changed and the sums by which
    the counts changed. A load that comes late changes what later ones did to
    its breeds, so counting starts again from the earliest such load.
    """
    spark = raw.sparkSession
    labels_path, deltas_path = os.path.join(store, "labels"), os.path.join(store, "deltas")
    todo = _grown_loads(raw, _stored(spark, deltas_path, DELTA_SCHEMA).where("chart IS NULL"))
    first, n_todo = todo.agg(F.min("load_id"), F.count(F.lit(1))).first()
    if first is None:
        return 0
    rows = raw.where((F.col("_dlt_load_id") >= first) & F.col("id").isNotNull())
    used = F.struct(*models.RAW_COLUMNS)
    versions = rows.groupBy("id", "_dlt_load_id").agg(F.max_by(used, "_dlt_id").alias("row")).select("row.*")
    old = _stored(spark, labels_path, LABEL_SCHEMA).where(F.col("load_id") < first)
    before = old.groupBy("breed_id").agg(F.max_by(F.struct("is_family_friendly", "labels"), "load_id").alias("row")).select(
        F.lit("").alias("load_id"), "breed_id", "row.*")
    both = before.unionByName(chart_labels(models.clean_raw_rows(versions))).withColumn("now", F.struct("is_family_friendly", "labels"))
    # A breed has at most one row per load here.
    sequence = both.withColumn("was", F.lag("now").over(Window.partitionBy("breed_id").orderBy("load_id")))
    changed = freeze(sequence.where((F.col("load_id") >= first) & ~F.col("now").eqNullSafe(F.col("was"))).select("load_id", "breed_id", "was", "now"))
    count = lambda side, n: F.transform(F.coalesce(f"{side}.labels", F.array()), lambda x: F.struct(
        x["chart"].alias("chart"), x["label"].alias("label"), F.lit(n).alias("n"), F.when(F.col(f"{side}.is_family_friendly"), n).otherwise(0).alias("f")))
    deltas = changed.select("load_id", F.inline(F.concat(count("now", 1), count("was", -1)))).groupBy("load_id", "chart", "label").agg(
        F.sum("n").alias("n_breeds"), F.sum("f").alias("n_family_friendly"))
    # Each load also gets one row without a chart. It replaces what is stored for a load that no longer changes anything.
    seen = raw.where(F.col("_dlt_load_id") >= first).groupBy(F.col("_dlt_load_id").alias("load_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    _store(changed.select("load_id", "breed_id", "now.*").unionByName(seen.select("load_id"), allowMissingColumns=True), labels_path)
    _store(deltas.unionByName(seen, allowMissingColumns=True), deltas_path)
    return n_todo


def count_history(store: str, spark: SparkSession) -> DataFrame:
    """The counts of every chart label after each load that changed them."""
    deltas = _stored(spark, os.path.join(store, "deltas"), DELTA_SCHEMA).where("n_breeds <> 0 OR n_family_friendly <> 0")
    so_far = Window.partitionBy("chart", "label").orderBy("load_id")
    return deltas.select("load_id", "chart", "label", F.sum("n_breeds").over(so_far).alias("n_breeds"),
                         F.sum("n_family_friendly").over(so_far).alias("n_family_friendly"))


def dashboard_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Weight-class and trait counts of the dashboard after every load that changed them."""
    store = store or scratch_path(checkpoint_dir(spark), "dashboard-history")
    count_new_loads(raw_table(spark, data_dir), store)
    return count_history(store, spark)
