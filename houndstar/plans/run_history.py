"""The engine's own check runs, recorded in the tables that the check and alert reports read.

A history folder holds ``check_results.parquet`` (a row per check per run) and
``run_log.parquet`` (a record per run), so every query of
:mod:`houndstar.plans.operations` works on it as on any other data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houndstar.plans.operations import check_results, gate_runs, match_alerts, run_log, summarize_runs

COMPONENT = "quality-tests"


def record_results(results: DataFrame, run_id: str, environment: str, seconds: float, history: str) -> DataFrame:
    """Append a run's results (``model``, ``check``, ``failures``, ``status``) to the check history; its rows as read back.

    Checks share passes over the models, so each is recorded with an equal share of the run's time.
    """
    spark = results.sparkSession
    n = max(results.count(), 1)
    message = F.when(F.col("status") != "pass", F.concat_ws(" ", "failures", F.lit("rows or limits failed")))
    rows = results.select(
        F.lit(run_id).alias("invocation_id"), F.current_timestamp().alias("generated_at"), F.lit(environment).alias("target"),
        F.concat_ws(".", F.lit("test.houndstar"), "model", "check").alias("unique_id"), "status", F.lit(seconds / n).alias("execution_time"),
        F.col("failures").cast("bigint").alias("failures"), message.alias("message"))
    rows.coalesce(1).write.mode("append").parquet(os.path.join(history, "check_results.parquet"))
    return check_results(spark, history).where(F.col("invocation_id") == run_id)


def record_run(results: DataFrame, run_id: str, environment: str, seconds: float, history: str):
    """Record a check run in the history and the run log, whatever its outcome; returns its gate row (``publish``, ``reason``)."""
    spark = results.sparkSession
    stored = summarize_runs(record_results(results, run_id, environment, seconds, history))
    checks = lambda c: F.when(F.size(c) > 0, F.col(c))
    counts = F.struct(F.col("total").alias("total_tests"), "passed", "failed", "warnings")
    record = stored.select(
        F.lit(run_id[:16]).alias("insert_id"), F.col("finished_at").alias("logged_at"), F.lit(COMPONENT).alias("component"), "severity",
        counts.alias("summary"), checks("failed_checks").alias("failed_tests"), checks("warned_checks").alias("warned_tests"),
        F.format_string("%d of %d checks passed in %s", "passed", "total", "target").alias("message"))
    record.coalesce(1).write.mode("append").parquet(os.path.join(history, "run_log.parquet"))
    return gate_runs(stored).first()


def recorded_run(spark: SparkSession, run_id: str, history: str, policies: DataFrame) -> DataFrame:
    """A run's log record with its publish decision and the alert policies that it sets off."""
    record = run_log(spark, history).where(F.col("insert_id") == run_id[:16])
    gate = gate_runs(summarize_runs(check_results(spark, history).where(F.col("invocation_id") == run_id)))
    alerts = match_alerts(record, policies).groupBy("insert_id").agg(F.array_sort(F.collect_set("policy_name")).alias("alerts"))
    decided = record.join(gate.select(F.substring("invocation_id", 1, 16).alias("insert_id"), "publish"), "insert_id")
    return decided.join(alerts, "insert_id", "left").select(
        "component", "severity", "summary.total_tests", "summary.passed", "summary.failed", "summary.warnings", "publish",
        F.coalesce("alerts", F.array().cast("array<string>")).alias("alerts"))
