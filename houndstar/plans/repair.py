"""Repairs of the raw table: copies and uncommitted loads taken out, lost records found."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houndstar.plans.ingest import RAW_ROW_COLUMNS
from houndstar.plans.star import raw_table
from houndstar.session import checkpoint_dir, freeze
from houndstar.sources import payloads as P
from houndstar.sources.tables import publish_build, published_mart, read_table, scratch_path

REPAIRED, SET_ASIDE = "breed_raw", "breed_raw_set_aside"
#: The raw columns that a fetched record must agree with, and those among them that hold long texts.
COMPARED = [c for c in RAW_ROW_COLUMNS if c != "id" and not c.startswith("coat__")]
LONG_TEXTS = ["description", "history"]


def repair_raw(raw: DataFrame, load_log: DataFrame, warehouse: str, environment: str = "dev") -> None:
    """Publish the raw table with every row once and committed loads only; all other rows are set aside.

    A load is committed when the log has it with status 0. Both tables go to a
    new folder that becomes the current one at the end, so a repair that stops
    midway changes nothing. Rows set aside by an earlier repair are judged
    again, so a load that was committed late returns.
    """
    spark, folder = raw.sparkSession, scratch_path(warehouse, "repair")
    earlier = published_mart(spark, warehouse, environment, SET_ASIDE)
    rows = raw if earlier is None else raw.unionByName(earlier)
    committed = load_log.where("status = 0").select(F.col("load_id").alias("_dlt_load_id"))
    # Copies of a row share its load, so each table removes its own.
    for name, kind in {REPAIRED: "left_semi", SET_ASIDE: "left_anti"}.items():
        part = rows.join(committed, "_dlt_load_id", kind).select(*raw.columns)
        part.dropDuplicates(["_dlt_id"]).write.parquet(os.path.join(folder, name))
    publish_build(spark, warehouse, environment, folder, [REPAIRED, SET_ASIDE])


def repair_raw_table(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The raw table after its repair: committed loads only, every row once."""
    warehouse = warehouse or scratch_path(checkpoint_dir(spark), "repairs")
    repair_raw(raw_table(spark, data_dir), read_table(spark, data_dir, "load_log"), warehouse)
    return published_mart(spark, warehouse, "dev", REPAIRED)


REPAIR_RAW_TABLE = """
SELECT DISTINCT ON (_dlt_id) * FROM breed_raw WHERE _dlt_load_id IN (SELECT load_id FROM load_log WHERE status = 0)
"""


def _compared_texts() -> Column:
    """A record's compared fields, long ones as digests."""
    return F.array(*[F.sha2(F.col(c), 256) if c in LONG_TEXTS else F.col(c) for c in COMPARED])


def lost_records(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Fetched records with an id whose content no row of the raw table has.

    A field that a record lacks agrees with anything. So each version of a breed
    in the raw table is cut to the fields that some fetched record of the breed
    has, and then looked up as a whole: the work grows with versions times
    sets of fields, not with versions times records.
    """
    firsts = P.first_landed_copies(P.guard_payloads(landed).where("accepted"))
    records = P.flatten_nested(P.records_of(firsts, ["file_name"])).where("id IS NOT NULL")
    content = F.sha2(F.to_json("texts"), 256).alias("content")
    fetched = freeze(records.select("file_name", "ordinal", "id", _compared_texts().alias("texts")).select(
        "file_name", "ordinal", "id", F.transform("texts", lambda t: t.isNotNull()).alias("given"), content))
    versions = raw.where("id IS NOT NULL").select("id", _compared_texts().alias("texts")).distinct()
    cut = F.zip_with("texts", "given", lambda text, given: F.when(given, text)).alias("texts")
    arrived = versions.join(fetched.select("id", "given").distinct(), "id").select("id", "given", cut).select("id", "given", content)
    known = raw.select("id").distinct().withColumn("known", F.lit(True))
    lost = fetched.join(arrived.distinct(), ["id", "given", "content"], "left_anti").join(known, "id", "left")
    return lost.select("file_name", "ordinal", F.col("id").alias("breed_id"), F.col("known").isNotNull().alias("id_known"))


def lost_payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched breed records whose content never reached the raw table, to be replayed."""
    return lost_records(read_table(spark, data_dir, "breed_payloads"), raw_table(spark, data_dir))
