"""The model build, its checks and the gated publication of the marts.

Every build writes its models to a folder of its own. The check suite runs on
them there, its results are recorded in the warehouse's check history, and only
if the gate passes does the folder become the environment's current one.
``refresh_warehouse`` is the whole daily run, from landed payloads on.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houndstar.plans import models
from houndstar.plans.ingest import Warehouse, read_raw, run_ingest
from houndstar.plans.run_history import record_run, recorded_run
from houndstar.plans.star import raw_table
from houndstar.plans.suite import frozen_staging, materialize_from_raw, suite_results
from houndstar.session import checkpoint_dir
from houndstar.sources.payloads import fetch_time
from houndstar.sources.tables import publish_build, publish_view, published_mart, read_table, scratch_path

MARTS = ["dim_breed", "fact_breed_metrics", "dim_temperaments"]
VIEWS = ["stg_breeds", "family_friendly_scores"]


class QualityGateError(RuntimeError):
    """Raised when a build's checks block publication."""


def build_folder(warehouse: str) -> str:
    return scratch_path(os.path.join(warehouse, "builds"), time.strftime("%Y%m%dT%H%M%SZ", time.gmtime()))


def history_folder(warehouse: str) -> str:
    """The data folder that holds the check runs of all builds."""
    return os.path.join(warehouse, "history")


def build_into(raw: DataFrame, warehouse: str, environment: str) -> DataFrame:
    """Publish the views and the marts of one environment unchecked; rows per model.

    Staging is computed once and saved to the checkpoint folder, from where the marts and counts read it.
    """
    spark = raw.sparkSession
    live = models.staging_model(raw)
    publish_view(live, "stg_breeds")
    publish_view(models.score_model(live), "family_friendly_scores")
    stg, folder = frozen_staging(raw), build_folder(warehouse)
    for name, df in {"dim_breed": models.dimension_from_staging(stg), "fact_breed_metrics": models.fact_model(stg),
                     "dim_temperaments": models.bridge_model(stg)}.items():
        df.write.parquet(os.path.join(folder, name))
    publish_build(spark, warehouse, environment, folder, MARTS)
    # Scores have one row per staged breed.
    built = {"stg_breeds": stg, "family_friendly_scores": stg} | {m: published_mart(spark, warehouse, environment, m) for m in MARTS}
    out = None
    for name, df in built.items():
        rows = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("model"), "n_rows")
        out = rows if out is None else out.unionByName(rows)
    return out


def build_star_schema(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                      environment: str = "dev") -> DataFrame:
    """Build all five models from the raw table; rows each holds after the build."""
    wh = warehouse or scratch_path(checkpoint_dir(spark), "marts")
    return build_into(raw_table(spark, data_dir), wh, environment)


class Build:
    """One build: its models and check results as stored, and the gate's decision on them."""

    def __init__(self, raw: DataFrame, warehouse: str, environment: str):
        spark = raw.sparkSession
        self.run_id, self.folder = uuid.uuid4().hex, build_folder(warehouse)
        self.models = materialize_from_raw(raw, self.folder)
        started, path = time.monotonic(), os.path.join(self.folder, "check_results")
        suite_results(self.models).write.parquet(path)
        self.results = spark.read.parquet(path)
        self.gate = record_run(self.results, self.run_id, environment, time.monotonic() - started, history_folder(warehouse))
        if self.gate.publish:
            publish_build(spark, warehouse, environment, self.folder, MARTS)
            for name in VIEWS:
                publish_view(self.models[name], name)

    def require_publication(self) -> None:
        if not self.gate.publish:
            raise QualityGateError(f"checks blocked publication ({self.gate.reason}); marts left unchanged")


def build_check_publish(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                        environment: str = "dev", fail_on_block: bool = False) -> DataFrame:
    """Build the models, check them, and publish the marts only if the gate passes.

    Returns every check's result with the run's decision (``publish``,
    ``reason``) and whether the marts were replaced. With ``fail_on_block``
    a blocked run raises :class:`QualityGateError` instead, for schedulers.
    """
    build = Build(raw_table(spark, data_dir), warehouse or scratch_path(checkpoint_dir(spark), "marts"), environment)
    if fail_on_block:
        build.require_publication()
    publish = F.lit(bool(build.gate.publish))
    return build.results.select(
        F.lit(build.run_id).alias("run_id"), "model", "check", "failures", "severity", "status",
        publish.alias("publish"), F.lit(build.gate.reason).cast("string").alias("reason"), publish.alias("published"))


def record_check_run(spark: SparkSession, data_dir: str, warehouse: str | None = None, environment: str = "dev") -> DataFrame:
    """Build and check the models; the run's record in the run log, with its publish decision and alerts."""
    wh = warehouse or scratch_path(checkpoint_dir(spark), "marts")
    build = Build(raw_table(spark, data_dir), wh, environment)
    return recorded_run(spark, build.run_id, history_folder(wh), read_table(spark, data_dir, "alert_policies"))


def refresh_warehouse(spark: SparkSession, data_dir: str, warehouse: str | None = None, environment: str = "dev",
                      fail_on_block: bool = False) -> DataFrame:
    """The daily run: load new payloads, build and check all models, publish the marts if the gate passes.

    Returns the new breed dimension, published or not, with each breed's latest
    fetch (``fetched_at``) and its number of rows in the raw table (``raw_rows``).
    """
    wh = Warehouse(warehouse or scratch_path(checkpoint_dir(spark), "warehouse"))
    run_ingest(read_table(spark, data_dir, "breed_payloads"), wh)
    raw = read_raw(spark, wh)
    build = Build(raw, wh.root, environment)
    if fail_on_block:
        build.require_publication()
    seen = raw.groupBy("id").agg(F.max(fetch_time("_source_file")).alias("fetched_at"), F.count(F.lit(1)).alias("raw_rows"))
    dimension = build.models["dim_breed"]
    return dimension.join(seen, dimension["breed_id"].eqNullSafe(seen["id"])).select(
        "breed_id", "fetched_at", "raw_rows", *models.DIMENSION_COLUMNS[1:])
