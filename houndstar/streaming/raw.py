"""Streaming jobs over raw-table rows: the latest record per breed and load counts.

Both keep their state in Spark's state store (in the stream's checkpoint)
and emit changed keys in update mode, with whole current values. A micro-batch
writes only those; one that runs again after a failure writes the same values
again instead of applying its changes twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houndstar.plans import models
from houndstar.plans.incremental import STAGING_SCHEMA
from houndstar.session import checkpoint_dir
from houndstar.sources.tables import scratch_path
from houndstar.sources.versioned import ChangedRows
from houndstar.streaming.common import run_available, table_stream

LOAD_ID_COUNTS_SCHEMA = "id bigint, n bigint, load_id string"


def _start(updates: DataFrame, each_batch, checkpoint: str, available_now: bool):
    writer = (updates.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_breeds_table(spark: SparkSession, path: str) -> ChangedRows:
    return ChangedRows(spark, path, STAGING_SCHEMA, ["breed_id"])


def latest_breeds_stream(rows: DataFrame, table: ChangedRows, checkpoint: str, available_now: bool = True):
    """Keep the newest raw row per breed id (NULL ids as one), cleaned.

    The state holds one row per breed: the row with the greatest (load id,
    row id) as text, so a late row of an old load never replaces a newer one
    and a repeated row changes nothing. Partial aggregation reduces each
    micro-batch to one row per breed and task before the shuffle.
    """
    best = rows.groupBy("id").agg(
        F.max_by(F.struct(*models.RAW_COLUMNS), F.struct("_dlt_load_id", "_dlt_id")).alias("row"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(models.clean_raw_rows(batch.select("row.*")), batch_id)

    return _start(best, each_batch, checkpoint, available_now)


def streaming_latest_breeds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Staging kept current by a stateful stream over breed_raw; the table afterwards."""
    base = root or scratch_path(checkpoint_dir(spark), "stream-latest")
    table = latest_breeds_table(spark, os.path.join(base, "stg_breeds"))
    run_available(latest_breeds_stream(table_stream(spark, data_dir, "breed_raw"), table,
                                       os.path.join(base, "checkpoint")))
    return table.current()


def load_counts_table(spark: SparkSession, path: str) -> ChangedRows:
    return ChangedRows(spark, path, LOAD_ID_COUNTS_SCHEMA, ["load_id", "id"])


def load_counts_stream(rows: DataFrame, table: ChangedRows, checkpoint: str, available_now: bool = True):
    """Rows per (load, breed id) kept in state; each micro-batch writes the counts that it changed.

    Per-load figures follow from this table: rows are the sum, breeds the
    number of non-NULL ids, NULL-id rows the count under the NULL id.
    """
    counts = rows.groupBy(F.col("_dlt_load_id").alias("load_id"), "id").agg(F.count(F.lit(1)).alias("n"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("load_id", "id", "n"), batch_id)

    return _start(counts, each_batch, checkpoint, available_now)


def per_load(counts: DataFrame) -> DataFrame:
    return counts.groupBy("load_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("id").cast("bigint").alias("n_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_id"))


def streaming_load_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Row and breed counts per load maintained by a stream over breed_raw."""
    base = root or scratch_path(checkpoint_dir(spark), "stream-load-counts")
    table = load_counts_table(spark, os.path.join(base, "load_id_counts"))
    run_available(load_counts_stream(table_stream(spark, data_dir, "breed_raw"), table,
                                     os.path.join(base, "checkpoint")))
    return per_load(table.current())
