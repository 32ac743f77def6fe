"""A persisted staging table kept current by merging only new loads.

Each run reads the row counts per load of the raw table (a scan of one
column), compares them with the merge log, and merges only loads that are
new or have received rows since they were merged (rows of an old load that
arrive late). The surviving row per breed id is the one with the greatest
(load id, row id) as text, exactly as in the full staging build; merging
the same rows again changes nothing. The table and the merge log are written
as one committed version, so a run that stops midway is redone from the
last committed version without skipping or double-applying a load.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houndstar.operators.dedup import latest_per_key
from houndstar.plans import models
from houndstar.plans.audits import AS_OF_PARAMETER
from houndstar.plans.star import raw_table
from houndstar.session import checkpoint_dir
from houndstar.sources.tables import scratch_path
from houndstar.sources.versioned import VersionedTable

STAGING_SCHEMA = (
    "breed_id bigint, breed_name string, breed_group string, bred_for string, origin string, "
    "country_code string, temperament string, description string, history string, weight_metric_raw string, "
    "weight_imperial_raw string, weight_kg_min bigint, weight_kg_max bigint, height_metric_raw string, "
    "height_imperial_raw string, height_cm_min bigint, height_cm_max bigint, life_span_raw string, "
    "life_span_years_min bigint, life_span_years_max bigint, reference_image_id string, _dlt_load_id string, "
    "_dlt_id string"
)
MERGED_SCHEMA = "load_id string, n_rows bigint"


class StagingStore:
    def __init__(self, spark: SparkSession, root: str):
        self.staging = VersionedTable(spark, os.path.join(root, "stg_breeds"), STAGING_SCHEMA)
        self.merged = VersionedTable(spark, os.path.join(root, "merged_loads"), MERGED_SCHEMA)


def merge_new_loads(raw: DataFrame, store: StagingStore, up_to: str | None = None) -> int:
    """Merge the loads not merged yet (optionally only those up to ``up_to``); return the count merged."""
    counts = raw.groupBy(F.col("_dlt_load_id").alias("load_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    if up_to is not None:
        counts = counts.where(F.col("load_id") <= F.lit(up_to))
    checkpoint_dir(raw.sparkSession)
    merged = store.merged.current()
    todo = counts.join(merged, ["load_id", "n_rows"], "left_anti").checkpoint(eager=True)
    n_todo = todo.count()
    if n_todo == 0:
        return 0
    loads = todo.select(F.col("load_id").alias("_dlt_load_id"))
    new_rows = raw.join(loads, "_dlt_load_id", "left_semi")
    fresh = models.clean_raw_rows(latest_per_key(new_rows.select(*models.RAW_COLUMNS), ["id"],
                                                 ["_dlt_load_id", "_dlt_id"]))
    version = max(store.staging.current_version() or 0, store.merged.current_version() or 0) + 1
    both = store.staging.current(before=version).unionByName(fresh)
    state = latest_per_key(both, ["breed_id"], ["_dlt_load_id", "_dlt_id"])
    store.staging.commit(state, version)
    merged_next = merged.join(todo.select("load_id"), "load_id", "left_anti").unionByName(todo)
    store.merged.commit(merged_next, version)
    return n_todo


def incremental_staging_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Staging kept by merging loads in two runs: up to load 1760000000, then the rest."""
    base = root or scratch_path(checkpoint_dir(spark), "incremental")
    store = StagingStore(spark, base)
    raw = raw_table(spark, data_dir)
    merge_new_loads(raw, store, up_to=AS_OF_PARAMETER)
    merge_new_loads(raw, store)
    return store.staging.current()
