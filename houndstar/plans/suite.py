"""The declared check suite of the star schema and the jobs that run it.

Seventy-seven checks over the five models: 73 block publication and 4 only
warn. Row-count limits are parameters of the suite, because limits that suit
one snapshot of a few hundred breeds do not suit every deployment.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houndstar.operators.checks import Check, check_failures, failing_rows, failure_parts, sum_parts, with_status
from houndstar.plans import models
from houndstar.plans.star import raw_table
from houndstar.session import checkpoint_dir
from houndstar.sources.tables import scratch_path

CATEGORY_SET = models.CATEGORIES
# Row-count limits per model: score, dimension, fact and bridge.
ROW_LIMITS = {"score": (1, 500), "dimension": (50, 500), "fact": (50, 500), "bridge": (100, 2000)}
# Inclusive ranges of the fact measures.
FACT_RANGES = {
    "life_span_years_min": (1, 25), "life_span_years_max": (1, 30), "life_span_years_avg": (1, 30),
    "weight_kg_min": (0.5, 100), "weight_kg_max": (1, 120), "weight_kg_avg": (0.5, 120),
    "height_cm_min": (10, 100), "height_cm_max": (15, 120), "height_cm_avg": (10, 120),
}
MEASURES = ["life_span_years", "weight_kg", "height_cm"]


def staging_suite() -> list[Check]:
    return [
        Check("unique_breed_id", "unique", ("breed_id",)),
        Check("not_null_breed_id", "not_null", ("breed_id",)),
        Check("not_null_breed_name", "not_null", ("breed_name",)),
    ]


def score_column_suite() -> list[Check]:
    return [
        Check("unique_breed_id", "unique", ("breed_id",)),
        Check("not_null_breed_id", "not_null", ("breed_id",)),
        Check("type_breed_id", "type", ("breed_id",), {"type": "int64"}),
        Check("not_null_breed_name", "not_null", ("breed_name",)),
        Check("type_breed_name", "type", ("breed_name",), {"type": "string"}),
        Check("length_breed_name", "length_between", ("breed_name",), {"min": 1, "max": 100}),
        Check("type_temperament", "type", ("temperament",), {"type": "string"}),
        Check("length_temperament", "length_between", ("temperament",), {"min": 1, "max": 500}),
        Check("not_null_positive_score", "not_null", ("positive_score",)),
        Check("type_positive_score", "type", ("positive_score",), {"type": "int64"}),
        Check("between_positive_score", "between", ("positive_score",), {"min": 0, "max": 200}),
        Check("type_in_positive_score", "type_in", ("positive_score",), {"types": ["int64", "integer"]}),
        Check("not_null_negative_score", "not_null", ("negative_score",)),
        Check("type_negative_score", "type", ("negative_score",), {"type": "int64"}),
        Check("between_negative_score", "between", ("negative_score",), {"min": -200, "max": 0}),
        Check("not_null_family_friendly_score", "not_null", ("family_friendly_score",)),
        Check("type_family_friendly_score", "type", ("family_friendly_score",), {"type": "int64"}),
        Check("between_family_friendly_score", "between", ("family_friendly_score",), {"min": -200, "max": 200}),
        Check("not_null_is_family_friendly", "not_null", ("is_family_friendly",)),
        Check("not_null_family_friendly_category", "not_null", ("family_friendly_category",)),
        Check("accepted_values_family_friendly_category", "accepted_values", ("family_friendly_category",),
              {"values": CATEGORY_SET}),
        Check("type_family_friendly_category", "type", ("family_friendly_category",), {"type": "string"}),
    ]


def score_table_suite() -> list[Check]:
    lo, hi = ROW_LIMITS["score"]
    return [
        Check("net_score_identity", "expression", (),
              {"expression": "family_friendly_score = positive_score + negative_score"}, severity="warn"),
        Check("flag_agrees", "expression", (),
              {"expression": "(is_family_friendly AND family_friendly_score >= 3) OR "
                             "(NOT is_family_friendly AND family_friendly_score < 3)"}, severity="warn"),
        Check("category_agrees", "expression", (),
              {"expression": "family_friendly_category = CASE WHEN family_friendly_score >= 6 THEN "
                             "'highly_family_friendly' WHEN family_friendly_score >= 3 THEN 'family_friendly' "
                             "WHEN family_friendly_score >= 0 THEN 'moderately_suitable' ELSE 'less_suitable' END"},
              severity="warn"),
        Check("positive_ge_negative", "pair_greater", ("positive_score", "negative_score"), {"or_equal": True}),
        Check("id_name_unique", "compound_unique", ("breed_id", "breed_name")),
        Check("row_count", "row_count_between", (), {"min": lo, "max": hi}),
        Check("columns_ordered", "columns_ordered", (), {"columns": models.SCORE_COLUMNS}),
    ]


def dimension_suite() -> list[Check]:
    lo, hi = ROW_LIMITS["dimension"]
    return [
        Check("not_null_breed_id", "not_null", ("breed_id",)),
        Check("unique_breed_id", "unique", ("breed_id",)),
        Check("type_breed_id", "type", ("breed_id",), {"type": "int64"}),
        Check("not_null_breed_name", "not_null", ("breed_name",)),
        Check("values_not_null_breed_name", "not_null", ("breed_name",)),
        Check("unique_breed_name", "unique", ("breed_name",)),
        Check("length_breed_name", "length_between", ("breed_name",), {"min": 2, "max": 100}),
        Check("not_null_family_friendly_score", "not_null", ("family_friendly_score",)),
        Check("not_null_is_family_friendly", "not_null", ("is_family_friendly",)),
        Check("not_null_family_friendly_category", "not_null", ("family_friendly_category",)),
        Check("in_set_family_friendly_category", "in_set", ("family_friendly_category",),
              {"values": CATEGORY_SET + ["unknown"]}),
        Check("row_count", "row_count_between", (), {"min": lo, "max": hi}),
        Check("equal_rowcount_staging", "equal_rowcount", (), {"to": "staging"}),
    ]


def fact_measure_suite() -> list[Check]:
    checks = [Check(f"between_{c}", "between", (c,), {"min": lo, "max": hi}) for c, (lo, hi) in FACT_RANGES.items()]
    for m in MEASURES:
        checks.append(Check(f"min_le_avg_{m}", "pair_greater", (f"{m}_avg", f"{m}_min"), {"or_equal": True}))
        checks.append(Check(f"avg_le_max_{m}", "pair_greater", (f"{m}_max", f"{m}_avg"), {"or_equal": True}))
    checks.append(Check("mean_life_span_years_avg", "mean_between", ("life_span_years_avg",), {"min": 8, "max": 18}))
    checks.append(Check("median_weight_kg_avg", "median_between", ("weight_kg_avg",), {"min": 5, "max": 50}))
    return checks


def fact_key_suite() -> list[Check]:
    lo, hi = ROW_LIMITS["fact"]
    return [
        Check("not_null_breed_id", "not_null", ("breed_id",)),
        Check("unique_breed_id", "unique", ("breed_id",)),
        Check("relationship_breed_id", "relationship", ("breed_id",), {"to": "dimension", "field": "breed_id"}),
        Check("type_breed_id", "type", ("breed_id",), {"type": "int64"}),
        Check("equal_rowcount_dimension", "equal_rowcount", (), {"to": "dimension"}),
        Check("row_count", "row_count_between", (), {"min": lo, "max": hi}),
    ]


def bridge_suite() -> list[Check]:
    lo, hi = ROW_LIMITS["bridge"]
    return [
        Check("not_null_breed_id", "not_null", ("breed_id",)),
        Check("not_null_temperament", "not_null", ("temperament",)),
        Check("values_not_null_temperament", "not_null", ("temperament",)),
        Check("relationship_breed_id", "relationship", ("breed_id",), {"to": "dimension", "field": "breed_id"}),
        Check("type_breed_id", "type", ("breed_id",), {"type": "int64"}),
        Check("length_temperament", "length_between", ("temperament",), {"min": 2, "max": 50}),
        Check("coverage", "coverage", ("breed_id",), {"to": "dimension", "ratio": 0.8}, severity="warn"),
        Check("unique_breed_temperament", "unique_combination", ("breed_id", "temperament")),
        Check("row_count", "row_count_between", (), {"min": lo, "max": hi}),
    ]


def full_suite() -> dict[str, list[Check]]:
    """Model name -> its checks; 77 in all."""
    return {
        "stg_breeds": staging_suite(),
        "family_friendly_scores": score_column_suite() + score_table_suite(),
        "dim_breed": dimension_suite(),
        "fact_breed_metrics": fact_key_suite() + fact_measure_suite(),
        "dim_temperaments": bridge_suite(),
    }


def models_from_staging(stg: DataFrame) -> dict[str, DataFrame]:
    """The five models as DataFrames over one staging relation."""
    return {
        "stg_breeds": stg,
        "family_friendly_scores": models.score_model(stg),
        "dim_breed": models.dimension_from_staging(stg),
        "fact_breed_metrics": models.fact_model(stg),
        "dim_temperaments": models.bridge_model(stg),
    }


def frozen_staging(raw: DataFrame) -> DataFrame:
    """Staging computed once and checkpointed to the shared checkpoint folder.

    Staging holds one row per breed however large the raw history is, so
    saving it is cheap, and every model and check after it reads the saved
    rows instead of scanning and shuffling the raw table again.
    """
    checkpoint_dir(raw.sparkSession)
    return models.staging_model(raw).checkpoint(eager=True)


def build_models(raw: DataFrame) -> dict[str, DataFrame]:
    """The five models over one raw table, staging computed once."""
    return models_from_staging(frozen_staging(raw))


def _parents(built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"staging": built["stg_breeds"], "dimension": built["dim_breed"]}


def suite_results(built: dict[str, DataFrame]) -> DataFrame:
    """(model, check, failures, severity, status) of all 77 checks over built models.

    Every model's partial counts meet in one union and one grouped sum, and
    severities come from a small table of the declarations.
    """
    parents = _parents(built)
    suite = full_suite()
    spark = next(iter(built.values())).sparkSession
    declared = spark.createDataFrame(
        [(m, ch.name, ch.severity, 0) for m, checks in suite.items() for ch in checks],
        "model string, check string, severity string, failures bigint")
    parts = [declared.select("model", "check", "failures")]
    for model, checks in suite.items():
        parts += [p.select(F.lit(model).alias("model"), "check", "failures")
                  for p in failure_parts(built[model], checks, parents)]
    totals = sum_parts(parts, ["model", "check"])
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    return totals.join(F.broadcast(declared.drop("failures")), ["model", "check"]).select(
        "model", "check", "failures", "severity", status.alias("status"))


def _model_checks(df: DataFrame, checks, parents=None) -> DataFrame:
    return with_status(check_failures(df, checks, parents), checks).select("check", "failures", "status")


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 77 declared checks over models built from the raw table."""
    return suite_results(build_models(raw_table(spark, data_dir)))


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging's three blocking checks with their failure counts."""
    built = build_models(raw_table(spark, data_dir))
    return _model_checks(built["stg_breeds"], staging_suite())


def score_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score model's seven table-level checks."""
    built = build_models(raw_table(spark, data_dir))
    return _model_checks(built["family_friendly_scores"], score_table_suite())


def dimension_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The breed dimension's thirteen checks."""
    built = build_models(raw_table(spark, data_dir))
    return _model_checks(built["dim_breed"], dimension_suite(), _parents(built))


def fact_measure_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, ordering, mean and median checks of the fact table."""
    built = build_models(raw_table(spark, data_dir))
    return _model_checks(built["fact_breed_metrics"], fact_measure_suite())


def bridge_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperament bridge's nine checks."""
    built = build_models(raw_table(spark, data_dir))
    return _model_checks(built["dim_temperaments"], bridge_suite(), _parents(built))


def suite_failures(built: dict[str, DataFrame], flagged: list[tuple[str, str]]) -> DataFrame | None:
    """Offending rows of the given (model, check) pairs: model, check, row (JSON)."""
    parents = _parents(built)
    wanted = set(flagged)
    out = None
    for model, checks in full_suite().items():
        for ch in checks:
            if (model, ch.name) not in wanted:
                continue
            rows = failing_rows(built[model], ch, parents).select(F.lit(model).alias("model"), "check", "row")
            out = rows if out is None else out.unionByName(rows)
    return out


def materialize_models(built: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Write each model once under ``target`` and return them as read back.

    Checks then scan small Parquet tables instead of re-deriving staging from
    the raw table for every check, and a lost executor costs one model's
    write, not the whole suite.
    """
    spark = next(iter(built.values())).sparkSession
    out = {}
    for name, df in built.items():
        path = os.path.join(target, name)
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def materialize_from_raw(raw: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write staging once, then the other four models from the written staging."""
    spark = raw.sparkSession
    path = os.path.join(target, "stg_breeds")
    models.staging_model(raw).write.mode("overwrite").parquet(path)
    stg = spark.read.parquet(path)
    rest = {k: v for k, v in models_from_staging(stg).items() if k != "stg_breeds"}
    return {"stg_breeds": stg, **materialize_models(rest, target)}


def store_failures(built: dict[str, DataFrame] | DataFrame, target: str) -> DataFrame:
    """Run the suite and write results and offending rows side by side under ``target``.

    Models go to ``target/models``, results to ``target/results`` and the
    offending rows of every failing or warning check to ``target/failures``,
    partitioned by model and check. Returns the stored rows as read back.
    """
    models_ = materialize_models(built, os.path.join(target, "models")) if isinstance(built, dict) else \
        materialize_from_raw(built, os.path.join(target, "models"))
    spark = next(iter(models_.values())).sparkSession
    suite_results(models_).write.mode("overwrite").parquet(os.path.join(target, "results"))
    results = spark.read.parquet(os.path.join(target, "results"))
    # One row per declared check at most: the list of flagged checks is bounded by the suite.
    flagged = [(r.model, r.check) for r in results.where(F.col("status") != "pass").select("model", "check").collect()]
    failures = suite_failures(models_, flagged)
    path = os.path.join(target, "failures")
    if failures is None:
        failures = spark.createDataFrame([], "model string, check string, row string")
    failures.write.mode("overwrite").partitionBy("model", "check").parquet(path)
    return spark.read.schema("row string, model string, check string").parquet(path).select("model", "check", "row")


def store_check_failures(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the suite and save every failing or warning check's offending rows.

    ``target`` defaults to a new folder under the session's checkpoint folder.
    """
    target = target or scratch_path(checkpoint_dir(spark), "check-failures")
    return store_failures(raw_table(spark, data_dir), target)
