"""Streaming summaries of check runs and rate-limited alert notifications.

Check results: repeated results are dropped by (invocation id, check id) in
the state store, so a repeat in a later micro-batch never counts twice; the
per-run aggregate is kept in state, and each micro-batch writes the summaries
of the runs that it changed.

Alerts: each micro-batch matches new run-log records against the policies
(a fixed lookup), drops records already matched (by insert id, also across
batches), and appends the new matches to a log. Notifications are recomputed
with the batch query's burst algorithm, but only from the latest burst anchor
before the batch's earliest new match, so out-of-order records are handled
exactly and in-order records cost only the open burst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houndstar.plans.operations import match_alerts, rate_limited
from houndstar.session import checkpoint_dir
from houndstar.sources.tables import read_table, scratch_path
from houndstar.operators.sequence import with_previous
from houndstar.session import freeze
from houndstar.sources.versioned import AppendLog, ChangedRows, VersionedTable
from houndstar.streaming.common import run_available, table_stream

SUMMARY_SCHEMA = (
    "invocation_id string, target string, finished_at timestamp, total bigint, passed bigint, failed bigint, "
    "warnings bigint, other bigint, failed_checks array<string>, warned_checks array<string>, severity string"
)
MATCH_SCHEMA = "insert_id string, policy_name string, logged_at timestamp, rate_limit_s bigint"
NOTIFICATION_SCHEMA = "policy_name string, insert_id string, logged_at timestamp, suppressed bigint"
ANCHOR_SCHEMA = "policy_name string, logged_at timestamp, insert_id string"


def _writer(df: DataFrame, mode: str, each_batch, checkpoint: str, available_now: bool):
    w = df.writeStream.outputMode(mode).foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def check_summaries_table(spark: SparkSession, path: str) -> ChangedRows:
    return ChangedRows(spark, path, SUMMARY_SCHEMA, ["invocation_id"])


def check_summaries_stream(results: DataFrame, table: ChangedRows, checkpoint: str,
                           available_now: bool = True):
    """Per-run summaries kept in state; each micro-batch writes those of the runs it changed."""
    uid, status = F.col("unique_id"), F.col("status")
    runs = results.dropDuplicates(["invocation_id", "unique_id"]).groupBy("invocation_id").agg(
        F.max("target").alias("target"),
        F.max("generated_at").alias("finished_at"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "pass").alias("passed"),
        F.collect_set(F.when(status == "fail", uid)).alias("failed_checks"),
        F.collect_set(F.when(status == "warn", uid)).alias("warned_checks"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        failed = F.size("failed_checks").cast("bigint")
        warnings = F.size("warned_checks").cast("bigint")
        changed = batch.select(
            "invocation_id", "target", "finished_at", F.col("total").cast("bigint").alias("total"),
            F.col("passed").cast("bigint").alias("passed"), failed.alias("failed"), warnings.alias("warnings"),
            (F.col("total") - F.col("passed") - failed - warnings).cast("bigint").alias("other"),
            F.array_sort("failed_checks").alias("failed_checks"), F.array_sort("warned_checks").alias("warned_checks"),
            F.when(failed > 0, "ERROR").when(warnings > 0, "WARNING").otherwise("INFO").alias("severity"))
        table.write(changed, batch_id)

    return _writer(runs, "update", each_batch, checkpoint, available_now)


def streaming_check_summaries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per check run summaries maintained by a stream over check_results."""
    base = root or scratch_path(checkpoint_dir(spark), "stream-check-summaries")
    table = check_summaries_table(spark, os.path.join(base, "summaries"))
    run_available(check_summaries_stream(table_stream(spark, data_dir, "check_results"), table,
                                         os.path.join(base, "checkpoint")))
    return table.current()


class AlertStore:
    """State of the alert stream: the match log, the notifications and the burst anchors."""

    def __init__(self, spark: SparkSession, root: str):
        self.matches = AppendLog(spark, os.path.join(root, "matches"), MATCH_SCHEMA)
        self.notifications = VersionedTable(spark, os.path.join(root, "notifications"), NOTIFICATION_SCHEMA)
        self.anchors = VersionedTable(spark, os.path.join(root, "anchors"), ANCHOR_SCHEMA)


def _order() -> F.Column:
    return F.struct("logged_at", "insert_id")


def _anchors(matches: DataFrame) -> DataFrame:
    """Matches that notify whatever came before: first of their policy, or after a full-limit pause."""
    keyed = matches.withColumn("__day", F.to_date("logged_at"))
    prev = with_previous(keyed, ["policy_name"], ["logged_at", "insert_id"], "__day", ["logged_at"])
    gap = F.col("logged_at").cast("double") - F.col("prev_logged_at").cast("double")
    anchor = F.col("prev_logged_at").isNull() | (gap >= F.col("rate_limit_s").cast("double"))
    return prev.where(anchor).select("policy_name", "logged_at", "insert_id")


def alert_stream(records: DataFrame, policies: DataFrame, store: AlertStore, checkpoint: str,
                 available_now: bool = True):
    """Match arriving run-log records and keep rate-limited notifications current.

    Each micro-batch appends its new matches to the match log and recomputes
    notifications only from the latest known burst anchor at or before its
    earliest new match: everything before that anchor is final. Late records
    move the restart point back; in-order records touch only the open burst.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if store.matches.already_committed(batch_id):
            return
        known = store.matches.rows(before=batch_id)
        new = freeze(match_alerts(batch, policies).join(known.select("insert_id", "policy_name"),
                                                        ["insert_id", "policy_name"], "left_anti")
                     .select(*known.columns))
        if new.limit(1).count() == 0:
            store.matches.append(new, batch_id)
            return
        earliest = new.groupBy("policy_name").agg(F.min(_order()).alias("__earliest"))
        anchors = store.anchors.current(before=batch_id)
        # The latest known anchor at or before the earliest new match; NULL (start over) when none.
        before = F.col("logged_at").isNotNull() & (_order() <= F.col("__earliest"))
        restart = (earliest.join(anchors, "policy_name", "left")
                   .groupBy("policy_name").agg(F.max(F.when(before, _order())).alias("__restart")))
        restart = freeze(restart.withColumn("__touched", F.lit(True)))
        after = (F.col("__restart").isNull()) | (_order() >= F.col("__restart"))
        affected = freeze(known.unionByName(new).join(restart, "policy_name").where(after)
                          .drop("__restart", "__touched"))
        redo = rate_limited(affected)
        # Rows of untouched policies, and rows before the restart anchor, stay as they are.
        final = F.col("__touched").isNull() | (F.col("__restart").isNotNull() & (_order() < F.col("__restart")))
        notes = store.notifications.current(before=batch_id)
        keep_notes = notes.join(restart, "policy_name", "left").where(final).drop("__restart", "__touched")
        keep_anchors = anchors.join(restart, "policy_name", "left").where(final).drop("__restart", "__touched")
        # Notifications and anchors first, the match log last: a batch that stops in between is redone whole.
        store.notifications.commit(keep_notes.unionByName(redo.select(*notes.columns)), batch_id)
        store.anchors.commit(keep_anchors.unionByName(_anchors(affected)), batch_id)
        store.matches.append(new, batch_id)

    return _writer(records, "append", each_batch, checkpoint, available_now)


def streaming_alert_notifications(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rate-limited notifications maintained by a stream over run_log."""
    base = root or scratch_path(checkpoint_dir(spark), "stream-alerts")
    store = AlertStore(spark, base)
    policies = read_table(spark, data_dir, "alert_policies")
    run_available(alert_stream(table_stream(spark, data_dir, "run_log"), policies, store,
                               os.path.join(base, "checkpoint")))
    return store.notifications.current()
