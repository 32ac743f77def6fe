"""Audits of the raw table: loads, repeats, conflicts, history and schema.

The raw table is append-only with one row per breed record per load, so most
audits group by load or by breed. Groupings use partial aggregation; ordered
scans per breed are split into load blocks (one breed may be re-sent far more
often than the others).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houndstar.functions.time import utc_date
from houndstar.functions.text import blank_to_null, split_items, strip_unicode
from houndstar.operators.sequence import with_last_marked, with_previous
from houndstar.operators.scoring import lexicon_table_score
from houndstar.plans import models
from houndstar.plans.star import raw_table, stg_breeds
from houndstar.session import freeze
from houndstar.sources.tables import read_table

AS_OF_PARAMETER = "1760000000"
STALE_AFTER_SECONDS = 90 * 86_400
APPROX_DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def exact_digest(cols: list[Column]) -> Column:
    """SHA-256 of the values as JSON with NULLs kept: equal exactly when the values are."""
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


def load_block() -> Column:
    """Block of a raw row for ordered scans per breed: its load and the first character of its row id.

    Monotone in (load id, row id), so rows of one breed in one load are split
    into up to one block per leading character, while the per-breed summary
    keeps one narrow row per block.
    """
    return F.struct(F.col("_dlt_load_id").alias("load"), F.substring("_dlt_id", 1, 1).alias("lead"))


def load_time(load_id: Column) -> Column:
    """Epoch seconds of a load: the integer before the '.' in its id."""
    return F.substring_index(load_id, ".", 1).try_cast("bigint")


def profile_loads(raw: DataFrame) -> DataFrame:
    """Rows, distinct ids and NULL ids per load, and which load is the latest."""
    per_load = raw.groupBy(F.col("_dlt_load_id").alias("load_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(F.col("id").isNull()).alias("n_null_id"),
    )
    newest = raw.select(F.max("_dlt_load_id")).scalar()
    return per_load.withColumn("is_latest", F.col("load_id") == newest)


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and breeds per load of the raw table, and which load is the latest."""
    return profile_loads(raw_table(spark, data_dir))


def audit_loads(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile raw-table loads with the load log."""
    rows = raw.groupBy(F.col("_dlt_load_id").alias("load_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    logged = log.select("load_id", "status", "inserted_at", F.lit(True).alias("__logged"))
    j = rows.join(logged, "load_id", "full_outer")
    committed = F.coalesce(F.col("__logged"), F.lit(False))
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    state = F.when(committed & (n_rows > 0), "ok").when(~committed, "uncommitted").otherwise("empty")
    return j.select("load_id", n_rows.alias("n_rows"), committed.alias("committed"), "status", "inserted_at",
                    state.alias("state"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncommitted loads, empty committed loads and row counts per load."""
    return audit_loads(raw_table(spark, data_dir), read_table(spark, data_dir, "load_log"))


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column, with their size."""
    digest = exact_digest([F.col(c) for c in raw.columns])
    g = raw.groupBy("_dlt_id", "_dlt_load_id", "id", digest.alias("__row")).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1).select("_dlt_id", "_dlt_load_id", "id", "copies")


def missed_ingest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of days (UTC) on which the daily ingest committed no load."""
    covered = read_table(spark, data_dir, "load_log").where("status = 0").select(utc_date("inserted_at").alias("day")).distinct()
    # One row per day, however many loads there are.
    following = F.lead("day").over(Window.orderBy("day"))
    gaps = covered.select("day", following.alias("next")).where(F.date_diff("next", "day") > 1)
    return gaps.select(F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"),
                       (F.date_diff("next", "day") - 1).cast("bigint").alias("n_days"))


MISSED_INGEST_DAYS = """
WITH covered AS (SELECT DISTINCT inserted_at::DATE AS day FROM load_log WHERE status = 0),
due AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM covered),
missed AS (SELECT day, day - row_number() OVER (ORDER BY day)::INT AS gap FROM due WHERE day NOT IN (SELECT day FROM covered))
SELECT min(day) AS first_day, max(day) AS last_day, count(*) AS n_days FROM missed GROUP BY gap
"""


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows appended more than once to the raw table."""
    return repeated_rows(raw_table(spark, data_dir))


def _distinct_keyed_rows(raw: DataFrame) -> DataFrame:
    """Rows with an id, one per row id (rows sharing a row id are copies)."""
    return raw.where(F.col("id").isNotNull()).dropDuplicates(["_dlt_id"])


def conflicts_within_loads(raw: DataFrame) -> DataFrame:
    """Breeds sent more than once in one load, with their distinct contents."""
    content = exact_digest([F.col(c) for c in models.CONTENT_COLUMNS])
    rows = _distinct_keyed_rows(raw.select("id", "_dlt_load_id", "_dlt_id", content.alias("__content")))
    g = rows.groupBy(F.col("id").alias("breed_id"), F.col("_dlt_load_id").alias("load_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("__content").alias("n_variants"),
        F.max("_dlt_id").alias("winner_row_id"),
    )
    return g.where(F.col("n_rows") >= 2)


def same_load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds sent more than once within a load, with variants and the surviving row id."""
    return conflicts_within_loads(raw_table(spark, data_dir))


def stale(stg: DataFrame, after_seconds: int = STALE_AFTER_SECONDS) -> DataFrame:
    """Breeds last seen more than ``after_seconds`` before the newest load.

    A breed's staged row comes from its greatest load id, so its last load is
    the staged row's load id: no second grouping of the raw table is needed.
    """
    # The newest load of the table is the newest staged load: staging keeps each
    # breed's greatest load id, NULL-id group included.
    newest = stg.select(F.max("_dlt_load_id")).scalar()
    age = load_time(F.lit(newest)) - load_time(F.col("_dlt_load_id"))
    return stg.where(F.col("breed_id").isNotNull() & (age > after_seconds)).select(
        "breed_id", "breed_name", F.col("_dlt_load_id").alias("last_load_id"),
        F.floor(age / 86_400).cast("bigint").alias("days_since"))


def stale_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds not sent for more than 90 days before the newest load."""
    return stale(freeze(stg_breeds(spark, data_dir)))


def schema_check(df: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    """Actual columns against a declared (name, type) list: positions, types and agreement."""
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    exp = {n: (i + 1, t) for i, (n, t) in enumerate(declared)}
    act = {n: (i + 1, t) for i, (n, t) in enumerate(actual)}
    names = [n for n, _ in declared] + [n for n, _ in actual if n not in exp]
    rows = []
    for n in names:
        e, a = exp.get(n), act.get(n)
        ok = e is not None and a is not None and e == a
        rows.append((n, e and e[0], a and a[0], e and e[1], a and a[1], ok))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected_position int, actual_position int, expected_type string, "
              "actual_type string, ok boolean")


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's columns against the declared source schema."""
    return schema_check(raw_table(spark, data_dir), models.RAW_SCHEMA)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blanks, exact distinct values and longest value.

    Columns are unpivoted to (column, value) pairs, counted per distinct value
    with partial aggregation, then summarised per column: one shuffle for all
    columns instead of one distinct count per column. Values travel as digests,
    so long texts never do.
    """
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    value = lambda c: F.col(c).cast("string")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.sha2(value(c), 256).alias("v"),
                               (strip_unicode(c) == "" if c in text_cols else F.lit(False)).alias("blank"),
                               (F.length(c) if c in text_cols else F.lit(None).cast("int")).alias("length"))
                      for c in df.columns])
    per_value = df.select(F.inline(pairs)).groupBy("column_name", "v", "blank", "length").agg(F.count(F.lit(1)).alias("n"))
    g = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_blank"),
        F.count("v").cast("bigint").alias("n_distinct"),
        F.max("length").cast("bigint").alias("max_length"),
    )
    return g


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of every raw column."""
    return profile_columns(raw_table(spark, data_dir))


def unparsed(stg: DataFrame) -> DataFrame:
    """Per measure: present raw texts and how many gave no minimum, no maximum or neither."""
    specs = [("weight", "weight_metric_raw", "weight_kg"), ("height", "height_metric_raw", "height_cm"),
             ("life_span", "life_span_raw", "life_span_years")]
    aggs = []
    for name, raw_col, prefix in specs:
        present = F.col(raw_col).isNotNull()
        lo, hi = F.col(f"{prefix}_min").isNull(), F.col(f"{prefix}_max").isNull()
        aggs += [F.count_if(present).alias(f"{name}__raw"), F.count_if(present & lo).alias(f"{name}__min"),
                 F.count_if(present & hi).alias(f"{name}__max"), F.count_if(present & lo & hi).alias(f"{name}__both")]
    one = stg.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(f"{n}__raw").alias("n_raw"),
                              F.col(f"{n}__min").alias("n_min_null"), F.col(f"{n}__max").alias("n_max_null"),
                              F.col(f"{n}__both").alias("n_both_null")) for n, _, _ in specs])
    return one.select(F.inline(rows))


def unparsed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged measurement texts that yield no minimum or maximum, per measure."""
    return unparsed(stg_breeds(spark, data_dir))


def _cleaned_content(raw: DataFrame) -> list[Column]:
    cols = []
    for c in models.CONTENT_COLUMNS:
        cols.append(F.col(c) if c == "id" else blank_to_null(c).alias(c))
    return cols


ROW_ORDER = ["_dlt_load_id", "_dlt_id"]


def _with_previous_content(raw: DataFrame) -> DataFrame:
    """Each breed row's content digest and that of the breed's row before it, in (load id, row id) order."""
    rows = freeze(_distinct_keyed_rows(raw.select("id", "_dlt_load_id", "_dlt_id",
                                                  exact_digest(_cleaned_content(raw)).alias("__content")))
                  .withColumn("__block", load_block()))
    return with_previous(rows, ["id"], ROW_ORDER, "__block", ["__content"])


def version_history(raw: DataFrame) -> DataFrame:
    """Intervals of unchanged cleaned content per breed across loads.

    Rows of a breed are ordered by (load id, row id); a row starts an interval
    when its content differs from the previous row's. Each row learns its
    interval's first row through a load-blocked scan, intervals are counted
    with a grouped sum, and each interval's end is the next interval's first
    load, found by a second blocked scan over interval starts only.
    """
    keys, order = ["id"], ROW_ORDER
    prev = _with_previous_content(raw)
    starts_here = F.col("prev___content").isNull() | (F.col("prev___content") != F.col("__content"))
    marked = with_last_marked(prev, keys, order, "__block",
                              F.when(starts_here, F.struct("_dlt_load_id", "_dlt_id")), "__interval")
    intervals = freeze(marked.groupBy("id", F.col("__interval._dlt_id").alias("from_row_id")).agg(
        F.first(F.col("__interval._dlt_load_id")).alias("valid_from_load"),
        F.count(F.lit(1)).alias("n_versions")))
    starts = intervals.select("id", "from_row_id", "valid_from_load")
    nexts = with_previous(starts.withColumnRenamed("from_row_id", "__start"), keys, ["valid_from_load", "__start"],
                          "valid_from_load", ["__start"])
    ends = nexts.where(F.col("prev___start").isNotNull()).select(
        "id", F.col("prev___start").alias("from_row_id"), F.col("valid_from_load").alias("valid_to_load"))
    out = intervals.join(ends, ["id", "from_row_id"], "left")
    return out.select(F.col("id").alias("breed_id"), "from_row_id", "valid_from_load", "valid_to_load",
                      "n_versions", F.col("valid_to_load").isNull().alias("is_current"))


def breed_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals of unchanged content of each breed's record across loads."""
    return version_history(raw_table(spark, data_dir))


def change_feed(raw: DataFrame) -> DataFrame:
    """Per load, the breeds whose cleaned record first appeared ('added') or changed ('changed')."""
    before = F.col("prev___content")
    change = F.when(before.isNull(), "added").when(before != F.col("__content"), "changed")
    return _with_previous_content(raw).withColumn("change", change).where("change IS NOT NULL").select(
        F.col("_dlt_load_id").alias("load_id"), F.col("id").alias("breed_id"), "change", F.col("_dlt_id").alias("row_id"))


def breed_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds added or changed at each load, for consumers that follow the raw table incrementally."""
    return change_feed(raw_table(spark, data_dir))


def category_changes(raw: DataFrame) -> DataFrame:
    """Rows at which a breed's family-friendly category differs from its previous row's."""
    keyed = _distinct_keyed_rows(raw.select("id", "_dlt_load_id", "_dlt_id", "temperament"))
    scored = models.with_scores(keyed.withColumn("temperament", blank_to_null("temperament")))
    summed = scored.select("id", "_dlt_load_id", "_dlt_id",
                           (F.col(models.POSITIVE) + F.col(models.NEGATIVE)).alias("score"))
    rows = freeze(summed.withColumn("category", models.category_of(F.col("score")))
                  .withColumn("__block", load_block()))
    prev = with_previous(rows, ["id"], ["_dlt_load_id", "_dlt_id"], "__block", ["category", "score"])
    changed = F.col("prev_category").isNotNull() & (F.col("prev_category") != F.col("category"))
    return prev.where(changed).select(
        F.col("id").alias("breed_id"), F.col("_dlt_load_id").alias("load_id"), F.col("_dlt_id").alias("row_id"),
        F.col("prev_category").alias("old_category"), F.col("category").alias("new_category"),
        F.col("prev_score").alias("old_score"), F.col("score").alias("new_score"))


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads at which a breed's family-friendly category changed."""
    return category_changes(raw_table(spark, data_dir))


def staging_as_of(raw: DataFrame, as_of: str) -> DataFrame:
    """Staging as it stood after load ``as_of``: only loads at or before it count.

    The load-id filter is pushed to the scan (and prunes partitions of a raw
    table partitioned by load id).
    """
    return models.staging_model(raw.where(F.col("_dlt_load_id") <= F.lit(as_of)))


def staging_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rebuilt as of load 1760000000."""
    return staging_as_of(raw_table(spark, data_dir), AS_OF_PARAMETER)


def dimension_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Added, removed and changed breeds between two builds of the dimension."""
    cols = [c for c in models.DIMENSION_COLUMNS if c != "breed_id"]
    o = old.where(F.col("breed_id").isNotNull()).select(F.col("breed_id").alias("__old_id"),
                                                        F.struct(*cols).alias("o"))
    n = new.where(F.col("breed_id").isNotNull()).select(F.col("breed_id").alias("__new_id"),
                                                        F.struct(*cols).alias("n"))
    j = o.join(n, o["__old_id"] == n["__new_id"], "full_outer").withColumn(
        "breed_id", F.coalesce(F.col("__old_id"), F.col("__new_id")))
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in cols]))
    change = (F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed")
              .when(F.size(diffs) > 0, "changed"))
    out = j.select("breed_id", change.alias("change"),
                   F.when(F.col("o").isNotNull() & F.col("n").isNotNull(), F.array_sort(diffs))
                   .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def mart_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breed-dimension changes between the build as of load 1760000000 and the full build."""
    raw = raw_table(spark, data_dir)
    old = models.dimension_from_staging(staging_as_of(raw, AS_OF_PARAMETER))
    new = models.dimension_from_staging(models.staging_model(raw))
    return dimension_changes(old, new)


def approx_distinct_per_load(raw: DataFrame) -> DataFrame:
    """Rows per load (exact) and distinct breed ids per load (HyperLogLog++ sketch)."""
    return raw.groupBy(F.col("_dlt_load_id").alias("load_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", APPROX_DISTINCT_RSD).cast("double").alias("n_ids_approx"))


def approx_distinct_breeds_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct breeds in each load."""
    return approx_distinct_per_load(raw_table(spark, data_dir))


def trait_items(raw: DataFrame) -> DataFrame:
    """Every temperament item of every raw row: trimmed, lower-cased, empty dropped."""
    return raw.select(F.explode(split_items("temperament")).alias("item")).select(F.lower("item").alias("trait"))


def top_traits(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent traits, ties by trait in binary order.

    Counting is exact: the trait vocabulary is small and map-side aggregation
    reduces each task's items to one row per trait before the shuffle, which
    is already cheaper than a sketch would be and has no error.
    """
    counts = trait_items(raw).groupBy("trait").agg(F.count(F.lit(1)).cast("double").alias("n_approx"))
    return counts.orderBy(F.col("n_approx").desc(), F.col("trait").asc()).limit(k)


def approx_trait_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent temperament traits over the whole raw history."""
    return top_traits(raw_table(spark, data_dir))


def weight_median(fact: DataFrame) -> DataFrame:
    """Count and approximate median of the non-NULL weight midpoints."""
    vals = fact.where(F.col("weight_kg_avg").isNotNull())
    return vals.agg(F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("weight_kg_avg", 0.5, PERCENTILE_ACCURACY).alias("median_weight_kg"))


def approx_weight_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median breed weight midpoint of the fact table."""
    return weight_median(models.fact_model(stg_breeds(spark, data_dir)))


def trait_lexicon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged temperaments scored against the trait_weights table."""
    stg = freeze(stg_breeds(spark, data_dir))
    weights = read_table(spark, data_dir, "trait_weights")
    return lexicon_table_score(stg, "breed_id", "temperament", weights).select(
        "breed_id", "positive_score", "negative_score", "score")

