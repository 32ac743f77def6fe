"""Queries over check-run results and the structured run log.

``check_results`` holds one row per check per check run, with whole runs
sometimes uploaded twice; ``run_log`` holds run records, sometimes delivered
twice. Repeats are removed by key before counting. Aggregations use partial
aggregation, per-check ordered scans are split into day blocks
(:mod:`houndstar.operators.sequence`), and so is the alert rate limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houndstar.functions.time import utc_date, utc_month
from houndstar.operators.dedup import latest_per_key
from houndstar.operators.ratelimit import rate_limit
from houndstar.operators.sequence import with_last_marked, with_previous
from houndstar.session import freeze
from houndstar.sources.tables import read_table

# Relative rank error allowed for approximate percentiles (1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "check_results")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def unique_results(results: DataFrame) -> DataFrame:
    """One row per (invocation_id, unique_id); repeated uploads are copies."""
    return results.dropDuplicates(["invocation_id", "unique_id"])


def summarize_runs(results: DataFrame) -> DataFrame:
    """Per check run: counts by status, failed and warned check lists, severity.

    One shuffle on the invocation id. Repeated rows are removed by collecting
    each run's distinct check ids per status; a run holds one suite, so the
    sets are bounded by the suite's size.
    """
    uid, status = F.col("unique_id"), F.col("status")
    g = results.groupBy("invocation_id").agg(
        F.max("target").alias("target"),
        F.max("generated_at").alias("finished_at"),
        F.size(F.collect_set(uid)).cast("bigint").alias("total"),
        F.size(F.collect_set(F.when(status == "pass", uid))).cast("bigint").alias("passed"),
        F.array_sort(F.collect_set(F.when(status == "fail", uid))).alias("failed_checks"),
        F.array_sort(F.collect_set(F.when(status == "warn", uid))).alias("warned_checks"),
    )
    failed = F.size("failed_checks").cast("bigint")
    warnings = F.size("warned_checks").cast("bigint")
    return g.select(
        "invocation_id", "target", "finished_at", "total", "passed",
        failed.alias("failed"), warnings.alias("warnings"),
        (F.col("total") - F.col("passed") - failed - warnings).alias("other"),
        "failed_checks", "warned_checks",
        F.when(failed > 0, F.lit("ERROR")).when(warnings > 0, F.lit("WARNING")).otherwise(F.lit("INFO")).alias(
            "severity"),
    )


def summarize_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per check run: totals, passed, failed, warnings, other, lists and severity."""
    return summarize_runs(check_results(spark, data_dir))


def gate_runs(summary: DataFrame) -> DataFrame:
    """Per run, whether its marts may be published, and why not.

    Any failed check blocks; so does any check that errored or was skipped,
    and a run with no results. Warnings never block.
    """
    publish = (F.col("failed") == 0) & (F.col("other") == 0) & (F.col("total") > 0)
    reason = (F.when(publish, F.lit(None).cast("string")).when(F.col("failed") > 0, F.lit("failed"))
              .when(F.col("other") > 0, F.lit("other")).otherwise(F.lit("empty")))
    return summary.select("invocation_id", "target", publish.alias("publish"), reason.alias("reason"))


class PublicationBlocked(RuntimeError):
    """A check run's results do not allow its marts to be published."""


def require_publish(gate: DataFrame, invocation_id: str) -> None:
    """Stop the calling job when the given check run may not publish (or is unknown).

    Reads the one gate row of that run; call it before replacing any mart.
    """
    row = gate.where(F.col("invocation_id") == invocation_id).select("publish", "reason").first()
    if row is None:
        raise PublicationBlocked(f"check run {invocation_id} has no results")
    if not row.publish:
        raise PublicationBlocked(f"check run {invocation_id} blocks publication: {row.reason}")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish decision per check run."""
    return gate_runs(summarize_runs(check_results(spark, data_dir)))


def latest_status(results: DataFrame) -> DataFrame:
    """Most recent result per (target, check): newest generated_at, then invocation id."""
    latest = latest_per_key(results, ["target", "unique_id"], ["generated_at", "invocation_id"])
    return latest.select("target", "unique_id", "invocation_id", "generated_at", "status", "failures")


def latest_check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every check in each environment."""
    return latest_status(check_results(spark, data_dir))


def flakiness(results: DataFrame) -> DataFrame:
    """Per (target, check): runs, fails, warns, errors, status flips and last status.

    The previous result of each row comes from a day-blocked scan, so a check
    with a very long history is spread over many tasks.
    """
    rows = freeze(unique_results(results).select("target", "unique_id", "generated_at", "invocation_id", "status")
                  .withColumn("__day", F.to_date("generated_at")))
    prev = with_previous(rows, ["target", "unique_id"], ["generated_at", "invocation_id"], "__day", ["status"])
    status = F.col("status")
    return prev.groupBy("target", "unique_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(status == "fail").alias("n_fail"),
        F.count_if(status == "warn").alias("n_warn"),
        F.count_if(status == "error").alias("n_error"),
        F.count_if(F.col("prev_status").isNotNull() & (F.col("prev_status") != status)).alias("n_flips"),
        F.max_by(status, F.struct("generated_at", "invocation_id")).alias("last_status"),
    )


def check_flakiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each check fails, warns, errors and flips, per environment."""
    return flakiness(check_results(spark, data_dir))


def failure_incidents(results: DataFrame) -> DataFrame:
    """Per check and environment, each unbroken series of results that blocked publication.

    A result belongs to the latest incident that began at or before it, so an
    incident's end is the first of its results that doesn't block. Both scans
    run in blocks of a day.
    """
    columns = ["target", "unique_id", "generated_at", "invocation_id"]
    rows = freeze(unique_results(results).select(*columns, "failures", (~F.col("status").isin("pass", "warn")).alias("blocks"),
                                                 F.to_date("generated_at").alias("__day")))
    scan = (columns[:2], columns[2:], "__day")
    begins = F.when(F.col("blocks") & ~F.coalesce("prev_blocks", F.lit(False)), F.struct("generated_at", "invocation_id"))
    marked = with_last_marked(with_previous(rows, *scan, ["blocks"]), *scan, begins, "began").where("began IS NOT NULL")
    blocks = F.col("blocks")
    return marked.groupBy("target", "unique_id", "began").agg(
        F.min(F.when(~blocks, F.col("generated_at"))).alias("resolved_at"), F.count_if(blocks).alias("n_results"),
        F.max(F.when(blocks, F.col("failures"))).alias("max_failures")).select(
            "target", "unique_id", F.col("began.invocation_id").alias("first_invocation_id"), F.col("began.generated_at").alias("started_at"),
            "resolved_at", "n_results", "max_failures")


def check_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken spell in which a check blocked publication in an environment."""
    return failure_incidents(check_results(spark, data_dir))


CHECK_FAILURE_INCIDENTS = """
WITH results AS (
  SELECT DISTINCT ON (invocation_id, unique_id) *, status NOT IN ('pass', 'warn') AS blocks FROM check_results
), numbered AS (
  SELECT *, row_number() OVER w AS n, lead(generated_at) OVER w AS next_at,
         row_number() OVER w - row_number() OVER (PARTITION BY target, unique_id, blocks ORDER BY generated_at, invocation_id) AS island
  FROM results WINDOW w AS (PARTITION BY target, unique_id ORDER BY generated_at, invocation_id)
)
SELECT target, unique_id, arg_min(invocation_id, n) AS first_invocation_id, arg_min(generated_at, n) AS started_at,
       arg_max_null(next_at, n) AS resolved_at, count(*) AS n_results, max(failures) AS max_failures
FROM numbered WHERE blocks GROUP BY target, unique_id, island
"""


def duration_percentiles(results: DataFrame) -> DataFrame:
    """Per check: exact result count and approximate median and 95th percentile time."""
    pct = F.percentile_approx("execution_time", [0.5, 0.95], PERCENTILE_ACCURACY)
    g = unique_results(results).groupBy("unique_id").agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
    return g.select("unique_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))


def check_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of each check's execution time."""
    return duration_percentiles(check_results(spark, data_dir))


def duration_trend(results: DataFrame) -> DataFrame:
    """Per check and week from Monday (UTC): results, exact median time and its change from the week before."""
    week = F.trunc(utc_date("generated_at"), "week")
    weeks = results.groupBy("unique_id", week.alias("week")).agg(F.count("*").alias("n_results"), F.median("execution_time").alias("median_s"))
    order = Window.partitionBy("unique_id").orderBy("week")
    before = F.when(F.lag("week").over(order) == F.date_sub("week", 7), F.lag("median_s").over(order))
    return weeks.select("*", (F.col("median_s") - before).alias("change_s"))


def check_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly median execution time of each check and how it changed."""
    return duration_trend(unique_results(check_results(spark, data_dir)))


def status_diff(latest: DataFrame, left: str = "dev", right: str = "prod") -> DataFrame:
    """Checks whose latest status differs between two environments."""
    t = F.col("target")
    g = latest.where(t.isin(left, right)).groupBy("unique_id").agg(
        F.max(F.when(t == left, F.col("status"))).alias(f"{left}_status"),
        F.max(F.when(t == right, F.col("status"))).alias(f"{right}_status"),
        F.max(F.when(t == left, F.col("generated_at"))).alias(f"{left}_at"),
        F.max(F.when(t == right, F.col("generated_at"))).alias(f"{right}_at"),
        F.count_if(t == left).alias("__l"), F.count_if(t == right).alias("__r"),
    )
    both = (F.col("__l") > 0) & (F.col("__r") > 0)
    return g.where(both & (F.col(f"{left}_status") != F.col(f"{right}_status"))).select(
        "unique_id", f"{left}_status", f"{right}_status", f"{left}_at", f"{right}_at")


def dev_prod_status_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks whose latest status differs between development and production."""
    return status_diff(latest_status(check_results(spark, data_dir)))


def match_alerts(records: DataFrame, policies: DataFrame) -> DataFrame:
    """(insert_id, policy_name, logged_at, rate_limit_s) per record an enabled policy matches.

    Component and severity must be equal (NULL matches nothing); a policy
    with ``failed_above`` also needs ``summary.failed`` above it. Matching
    runs before deduplication, so only matched records are shuffled.
    """
    p = policies.where("enabled").alias("p")
    r = records.alias("r")
    cond = ((F.col("r.component") == F.col("p.component")) & (F.col("r.severity") == F.col("p.severity"))
            & (F.col("p.failed_above").isNull()
               | (F.col("r.summary.failed").isNotNull() & (F.col("r.summary.failed") > F.col("p.failed_above")))))
    matched = r.join(p, cond, "inner").select(
        F.col("r.insert_id").alias("insert_id"), F.col("p.policy_name").alias("policy_name"),
        F.col("r.logged_at").alias("logged_at"), F.col("p.rate_limit_s").alias("rate_limit_s"))
    return matched.dropDuplicates(["insert_id", "policy_name"])


def alert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log records that an enabled alert policy matches."""
    m = match_alerts(run_log(spark, data_dir), read_table(spark, data_dir, "alert_policies"))
    return m.select("insert_id", "policy_name", "logged_at")


def rate_limited(matches: DataFrame) -> DataFrame:
    """Notifications under each policy's rate limit, with suppressed counts."""
    return rate_limit(matches, "policy_name", "logged_at", "insert_id", "rate_limit_s")


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limited notifications per alert policy with suppressed-match counts."""
    return rate_limited(match_alerts(run_log(spark, data_dir), read_table(spark, data_dir, "alert_policies")))


def ingest_health(records: DataFrame, component: str = "breed-ingest") -> DataFrame:
    """Per UTC month: ingest runs, runs that ended in error and the error rate."""
    runs = records.where(F.col("component") == component).dropDuplicates(["insert_id"])
    g = runs.groupBy(utc_month("logged_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if(F.col("severity") == "ERROR").alias("n_errors"))
    return g.withColumn("error_rate", F.col("n_errors") / F.col("n_runs"))


def ingest_health_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ingest runs and error share from the run log."""
    return ingest_health(run_log(spark, data_dir))


def daily_counts(records: DataFrame) -> DataFrame:
    """Records per UTC day, component and severity, repeats removed."""
    return (records.dropDuplicates(["insert_id"])
            .groupBy(utc_date("logged_at").alias("day"), "component", "severity")
            .agg(F.count(F.lit(1)).alias("n_records")))


def run_log_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily run-log records by component and severity."""
    return daily_counts(run_log(spark, data_dir))
