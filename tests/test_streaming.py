"""Streaming jobs: several micro-batches, a stop and a restart give the batch results."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from houndstar.plans import operations, star
from houndstar.plans.audits import profile_loads
from houndstar.sources.versioned import ChangedRows
from houndstar.streaming import common, operations as s_ops, payloads as s_pay, raw as s_raw
from tests.compare import normalise

N_FILES = 6


def _land(table: pd.DataFrame, folder: str, first: int, last: int, schema) -> None:
    """Write slices first..last-1 of the table as separate files, oldest first."""
    os.makedirs(folder, exist_ok=True)
    parts = [table.iloc[i::1][int(len(table) * k / N_FILES):int(len(table) * (k + 1) / N_FILES)]
             for i, k in [(0, k) for k in range(N_FILES)]]
    for k in range(first, last):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(parts[k], schema=schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def _run_in_two_halves(spark, data_dir, name, scratch_dir, start, order=None, shuffle_seed=None):
    """Land the first half, run to completion, land the rest, restart from the checkpoint."""
    path = os.path.join(data_dir, f"{name}.parquet")
    table = pd.read_parquet(path)
    if order:
        table = table.sort_values(order, kind="mergesort")
    if shuffle_seed is not None:
        table = table.sample(frac=1.0, random_state=shuffle_seed)
    arrow_schema = pq.read_schema(path)
    landing = os.path.join(scratch_dir, "landing")
    schema = spark.read.parquet(path).schema
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _land(table, landing, 0, N_FILES // 2, arrow_schema)
    common.run_available(start(common.read_stream(spark, landing, schema, max_files_per_trigger=1), checkpoint))
    _land(table, landing, N_FILES // 2, N_FILES, arrow_schema)
    common.run_available(start(common.read_stream(spark, landing, schema, max_files_per_trigger=1), checkpoint))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streaming_latest_breeds_equals_staging(spark, data_root, scale, scratch_dir):
    data_dir = os.path.join(data_root, scale)
    table = s_raw.latest_breeds_table(spark, os.path.join(scratch_dir, "stg"))
    _run_in_two_halves(spark, data_dir, "breed_raw", scratch_dir,
                       lambda src, ck: s_raw.latest_breeds_stream(src, table, ck))
    assert normalise(table.current().collect()) == normalise(star.stg_breeds(spark, data_dir).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streaming_load_counts_equal_profile(spark, data_root, scale, scratch_dir):
    data_dir = os.path.join(data_root, scale)
    table = s_raw.load_counts_table(spark, os.path.join(scratch_dir, "counts"))
    _run_in_two_halves(spark, data_dir, "breed_raw", scratch_dir,
                       lambda src, ck: s_raw.load_counts_stream(src, table, ck))
    got = s_raw.per_load(table.current())
    want = profile_loads(star.raw_table(spark, data_dir)).drop("is_latest")
    assert normalise(got.collect()) == normalise(want.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streaming_check_summaries_equal_batch(spark, data_root, scale, scratch_dir):
    data_dir = os.path.join(data_root, scale)
    table = s_ops.check_summaries_table(spark, os.path.join(scratch_dir, "summaries"))
    _run_in_two_halves(spark, data_dir, "check_results", scratch_dir,
                       lambda src, ck: s_ops.check_summaries_stream(src, table, ck))
    want = operations.summarize_check_results(spark, data_dir)
    assert normalise(table.current().select(*want.columns).collect()) == normalise(want.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streaming_alerts_equal_batch(spark, data_root, scale, scratch_dir):
    data_dir = os.path.join(data_root, scale)
    store = s_ops.AlertStore(spark, os.path.join(scratch_dir, "alerts"))
    policies = spark.read.parquet(os.path.join(data_dir, "alert_policies.parquet"))
    _run_in_two_halves(spark, data_dir, "run_log", scratch_dir,
                       lambda src, ck: s_ops.alert_stream(src, policies, store, ck))
    want = operations.alert_notifications(spark, data_dir)
    assert normalise(store.notifications.current().collect()) == normalise(want.collect())


def test_registered_streaming_queries_run(spark, sf001, scratch_dir):
    assert s_raw.streaming_latest_breeds(spark, sf001, os.path.join(scratch_dir, "a")).count() > 0
    assert s_pay.streaming_payload_quarantine(spark, sf001, os.path.join(scratch_dir, "b")).count() > 0


@pytest.mark.parametrize("seed", [3, 11])
def test_streaming_alerts_with_records_out_of_order(spark, data_root, seed, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.1")
    store = s_ops.AlertStore(spark, os.path.join(scratch_dir, "alerts"))
    policies = spark.read.parquet(os.path.join(data_dir, "alert_policies.parquet"))
    _run_in_two_halves(spark, data_dir, "run_log", scratch_dir,
                       lambda src, ck: s_ops.alert_stream(src, policies, store, ck), shuffle_seed=seed)
    want = operations.alert_notifications(spark, data_dir)
    assert normalise(store.notifications.current().collect()) == normalise(want.collect())


def test_a_batch_that_runs_again_replaces_what_it_wrote(spark, scratch_dir):
    table = ChangedRows(spark, os.path.join(scratch_dir, "t"), "k string, n bigint", ["k"])
    rows = lambda *r: spark.createDataFrame(r, "k string, n bigint")
    assert table.current().count() == 0
    table.write(rows(("a", 1), (None, 1), ("c", None)), 0)
    table.write(rows(("a", 7)), 1)  # stopped before it wrote all of its rows
    table.write(rows(("a", 2), (None, 5)), 1)
    table.write(rows(("d", 1)).limit(0), 10)
    assert sorted(((r.k or "", r.n) for r in table.current().collect()), key=str) == [("", 5), ("a", 2), ("c", None)]
