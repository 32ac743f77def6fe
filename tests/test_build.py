"""Incremental staging, the model build and gated publication."""

import os

import pytest
from pyspark.sql import functions as F

from houndstar.plans import build, incremental, operations, star, suite
from houndstar.sources.tables import publish_build, published_mart
from tests.compare import normalise


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_merge_equals_full_staging(spark, data_root, scale, scratch_dir):
    data_dir = os.path.join(data_root, scale)
    got = incremental.incremental_staging_merge(spark, data_dir, os.path.join(scratch_dir, "inc"))
    assert normalise(got.collect()) == normalise(star.stg_breeds(spark, data_dir).collect())


def test_incremental_merge_in_many_runs_with_late_rows(spark, sf001, scratch_dir):
    raw = star.raw_table(spark, sf001)
    loads = sorted(r[0] for r in raw.select("_dlt_load_id").distinct().collect())
    store = incremental.StagingStore(spark, os.path.join(scratch_dir, "inc"))
    # Runs see a growing raw table; rows of old loads arrive only in the last run.
    first, late = raw.where(F.col("_dlt_id") < "M"), raw
    for bound in loads[::3]:
        incremental.merge_new_loads(first, store, up_to=bound)
    incremental.merge_new_loads(late, store)
    assert incremental.merge_new_loads(late, store) == 0
    assert normalise(store.staging.current().collect()) == normalise(star.stg_breeds(spark, sf001).collect())


def test_build_star_schema_counts_and_rebuild(spark, sf001, scratch_dir):
    wh = os.path.join(scratch_dir, "marts")
    first = {r.model: r.n_rows for r in build.build_star_schema(spark, sf001, wh, "dev").collect()}
    stg = star.stg_breeds(spark, sf001).count()
    assert first["stg_breeds"] == stg and first["dim_breed"] == stg and first["fact_breed_metrics"] == stg
    assert first["dim_temperaments"] == star.dim_temperaments(spark, sf001).count()
    again = {r.model: r.n_rows for r in build.build_star_schema(spark, sf001, wh, "dev").collect()}
    assert again == first
    assert published_mart(spark, wh, "prod", "dim_breed") is None
    build.build_star_schema(spark, sf001, wh, "prod").collect()
    assert published_mart(spark, wh, "prod", "dim_breed").count() == stg


def test_failing_gate_leaves_published_marts_untouched(spark, sf001, scratch_dir):
    wh = os.path.join(scratch_dir, "marts")
    res = build.build_check_publish(spark, sf001, wh, "dev")
    rows = res.collect()
    assert len(rows) == 77 and not rows[0].publish and not rows[0].published
    assert published_mart(spark, wh, "dev", "dim_breed") is None
    with pytest.raises(build.QualityGateError):
        build.build_check_publish(spark, sf001, wh, "dev", fail_on_block=True)


def test_passing_gate_publishes(spark, sf001, scratch_dir, monkeypatch):
    # Limits widened and the failing checks of the dirty sample dropped, to see a run that passes.
    monkeypatch.setattr(suite, "ROW_LIMITS", {k: (0, 10**9) for k in suite.ROW_LIMITS})
    wh = os.path.join(scratch_dir, "marts")
    blocked = {(r.model, r.check) for r in build.build_check_publish(spark, sf001, wh, "dev").collect()
               if r.status == "fail"}
    original = suite.full_suite

    def passing_suite():
        return {m: [c for c in cs if (m, c.name) not in blocked] for m, cs in original().items()}

    monkeypatch.setattr(suite, "full_suite", passing_suite)
    rows = build.build_check_publish(spark, sf001, wh, "dev").collect()
    assert rows[0].publish and rows[0].published
    assert published_mart(spark, wh, "dev", "dim_breed").count() == star.stg_breeds(spark, sf001).count()
    assert spark.table("breeds_dev.dim_temperaments").count() == star.dim_temperaments(spark, sf001).count()


def test_join_form_of_dimension_equals_projection(spark, sf001):
    from houndstar.plans import models
    stg = star.stg_breeds(spark, sf001)
    joined = models.dimension_model(stg, models.score_model(stg))
    projected = models.dimension_from_staging(stg)
    assert joined.columns == projected.columns
    assert normalise(joined.collect()) == normalise(projected.collect())


def test_build_publishes_views(spark, sf001, scratch_dir):
    build.build_star_schema(spark, sf001, os.path.join(scratch_dir, "marts"), "dev").collect()
    assert spark.table("stg_breeds").count() == star.stg_breeds(spark, sf001).count()
    assert spark.table("family_friendly_scores").columns[-1] == "family_friendly_category"


def test_job_entry_point(spark, sf001, scratch_dir):
    from houndstar import jobs
    wh = os.path.join(scratch_dir, "wh")
    assert jobs.main(["ingest", "--data", sf001, "--warehouse", wh]) == 0
    assert jobs.main(["build", "--data", sf001, "--warehouse", wh]) == 1  # the sample fails declared checks
    assert published_mart(spark, wh, "dev", "dim_breed") is None
    assert jobs.main(["refresh", "--data", sf001, "--warehouse", wh]) == 1


def test_a_build_that_stops_midway_leaves_the_marts_as_they_were(spark, sf001, scratch_dir, monkeypatch):
    wh = os.path.join(scratch_dir, "marts")
    build.build_star_schema(spark, sf001, wh, "dev").collect()
    before = {m: normalise(published_mart(spark, wh, "dev", m).collect()) for m in build.MARTS}

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(build, "publish_build", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        build.build_into(star.raw_table(spark, sf001).limit(5), wh, "dev")
    assert {m: normalise(published_mart(spark, wh, "dev", m).collect()) for m in build.MARTS} == before
    # One stopped between the record of a publication and the catalog: readers of the warehouse see all new marts.
    monkeypatch.setattr(type(spark.catalog), "refreshTable", stopped)
    folder = os.path.join(scratch_dir, "new")
    for mart in build.MARTS:
        spark.range(3).write.parquet(os.path.join(folder, mart))
    with pytest.raises(RuntimeError, match="stopped"):
        publish_build(spark, wh, "dev", folder, build.MARTS)
    assert [published_mart(spark, wh, "dev", m).count() for m in build.MARTS] == [3, 3, 3]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_builds_record_their_check_runs(spark, data_root, scale, scratch_dir):
    data_dir, wh = os.path.join(data_root, scale), os.path.join(scratch_dir, "marts")
    run = build.record_check_run(spark, data_dir, wh).collect()
    assert len(run) == 1 and run[0].component == "quality-tests" and run[0].total_tests == 77
    assert (run[0].severity, run[0].publish) == ("ERROR", False) and run[0].failed > 0
    policies = {p.policy_name for p in spark.read.parquet(os.path.join(data_dir, "alert_policies.parquet")).collect()
                if p.enabled and p.component == "quality-tests" and p.severity == "ERROR" and (p.failed_above is None or run[0].failed > p.failed_above)}
    assert run[0].alerts == sorted(policies)
    history = build.history_folder(wh)
    first = normalise(operations.run_log(spark, history).collect())
    build.record_check_run(spark, data_dir, wh, "prod").collect()
    both = operations.run_log(spark, history)
    assert both.count() == 2 and set(first) < set(normalise(both.collect()))
    # The reports work on the engine's own runs, whose tables look like the ones it is given.
    for table in ("check_results", "run_log"):
        given = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
        assert spark.read.parquet(os.path.join(history, f"{table}.parquet")).dtypes == given.dtypes
    assert [r.publish for r in operations.quality_gate(spark, history).collect()] == [False, False]
    assert operations.latest_check_status(spark, history).count() == 2 * 77
    assert operations.dev_prod_status_diff(spark, history).count() == 0
