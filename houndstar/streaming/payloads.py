"""Continuous ingest of landed payloads and their quarantine.

``ingest_stream`` runs the batch ingest on every micro-batch: quarantine,
first copy per file name, archive, flatten with lineage, append partitioned
by load id, and the ledger. The ledger makes a file name load once across
micro-batches and restarts; the stream's checkpoint records which landed
files were processed, and a micro-batch that is run again after a failure
replaces the partitions it wrote instead of adding to them.

``quarantine_stream`` only filters, so it writes with the exactly-once
Parquet file sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houndstar.plans.ingest import RAW_ROW_COLUMNS, Warehouse, read_raw, run_ingest
from houndstar.session import checkpoint_dir
from houndstar.sources.payloads import guard_payloads
from houndstar.sources.tables import scratch_path
from houndstar.streaming.common import run_available, table_stream

QUARANTINE_COLUMNS = ["payload_id", "file_name", "landed_at", "reason"]


def ingest_stream(landed: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Start the ingest over a stream of landed payload rows."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        run_ingest(batch, wh)

    writer = landed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Everything appended to the raw table, with source file and position."""
    return read_raw(spark, wh).select(
        F.col("_source_file").alias("file_name"), F.col("_source_ordinal").alias("ordinal"),
        *RAW_ROW_COLUMNS, "_dlt_load_id", "_dlt_id")


def streaming_breed_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The ingest as a stream over breed_payloads; the rows in the raw table afterwards."""
    base = root or scratch_path(checkpoint_dir(spark), "stream-ingest")
    wh = Warehouse(os.path.join(base, "warehouse"))
    run_available(ingest_stream(table_stream(spark, data_dir, "breed_payloads"), wh,
                                os.path.join(base, "checkpoint")))
    return ingested_rows(spark, wh)


def quarantine_stream(landed: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Divert payloads that are not one JSON array to ``target`` with their reason."""
    rejected = guard_payloads(landed).where(~F.col("accepted")).select(*QUARANTINE_COLUMNS)
    writer = (rejected.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_payload_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rejected payloads with their reason, as written by the streaming quarantine."""
    base = root or scratch_path(checkpoint_dir(spark), "stream-quarantine")
    target = os.path.join(base, "quarantine")
    run_available(quarantine_stream(table_stream(spark, data_dir, "breed_payloads"), target,
                                    os.path.join(base, "checkpoint")))
    return spark.read.schema("payload_id bigint, file_name string, landed_at timestamp, reason string").parquet(
        target)
