"""Raw-table audits against DuckDB, and the approximate queries within their tolerance."""

import math
import os

import pandas as pd
import pytest

from houndstar.plans import audits, duckdb_sql
from tests.compare import assert_same, duckdb_rows

CASES = {
    "load_profile": (audits.load_profile, duckdb_sql.LOAD_PROFILE),
    "load_audit": (audits.load_audit, duckdb_sql.LOAD_AUDIT),
    "duplicate_raw_rows": (audits.duplicate_raw_rows, duckdb_sql.DUPLICATE_RAW_ROWS),
    "same_load_conflicts": (audits.same_load_conflicts, duckdb_sql.SAME_LOAD_CONFLICTS),
    "stale_breeds": (audits.stale_breeds, duckdb_sql.STALE_BREEDS),
    "raw_column_profile": (audits.raw_column_profile, duckdb_sql.RAW_COLUMN_PROFILE),
    "unparsed_measurements": (audits.unparsed_measurements, duckdb_sql.UNPARSED_MEASUREMENTS),
    "breed_version_history": (audits.breed_version_history, duckdb_sql.BREED_VERSION_HISTORY),
    "breed_change_feed": (audits.breed_change_feed, duckdb_sql.BREED_CHANGE_FEED),
    "score_changes": (audits.score_changes, duckdb_sql.SCORE_CHANGES),
    "staging_as_of_load": (audits.staging_as_of_load, duckdb_sql.STAGING_AS_OF_LOAD),
    "mart_change_report": (audits.mart_change_report, duckdb_sql.MART_CHANGE_REPORT),
    "trait_lexicon_score": (audits.trait_lexicon_score, duckdb_sql.TRAIT_LEXICON_SCORE),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, name, scale):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root, scale)
    assert_same(fn(spark, data_dir), data_dir, sql)


def test_source_schema_check_accepts_raw_table(spark, sf001):
    rows = audits.source_schema_check(spark, sf001).collect()
    assert len(rows) == 17 and all(r.ok for r in rows)


def test_source_schema_check_reports_drift(spark):
    df = spark.createDataFrame([], "id string, name string, extra bigint")
    got = {r.column_name: r for r in audits.schema_check(df, [("name", "string"), ("id", "bigint")]).collect()}
    assert not got["id"].ok and got["id"].actual_type == "string" and got["id"].expected_position == 2
    assert not got["name"].ok and got["name"].actual_position == 2
    assert got["extra"].expected_position is None and not got["extra"].ok


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_5_percent(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    _, exact = duckdb_rows(data_dir, duckdb_sql.LOAD_PROFILE)
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = audits.approx_distinct_breeds_per_load(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        n_rows, n_ids = want[r.load_id]
        assert r.n_rows == n_rows
        assert abs(r.n_ids_approx - n_ids) <= 0.05 * n_ids


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_traits(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    raw = pd.read_parquet(os.path.join(data_dir, "breed_raw.parquet"))
    ws = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xa0, 0x1680, *range(0x2000, 0x200b),
                                  0x2028, 0x2029, 0x202f, 0x205f, 0x3000])
    counts = {}
    for t in raw.temperament.dropna():
        for item in t.split(","):
            item = item.strip(ws).lower()
            if item:
                counts[item] = counts.get(item, 0) + 1
    exact = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = [(r.trait, r.n_approx) for r in audits.approx_trait_frequency(spark, data_dir).collect()]
    assert sorted(got) == sorted((t, float(n)) for t, n in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weight_median_within_rank_tolerance(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    _, rows = duckdb_rows(data_dir, duckdb_sql.FACT_BREED_METRICS)
    vals = sorted(r[6] for r in rows if r[6] is not None)
    n = len(vals)
    got = audits.approx_weight_median(spark, data_dir).collect()[0]
    assert got.n == n
    lo = vals[min(n, max(1, math.floor(0.49 * n))) - 1]
    hi = vals[min(n, max(1, math.ceil(0.51 * n))) - 1]
    assert lo <= got.median_weight_kg <= hi
