"""The check suite: per-model checks against DuckDB and each check kind on small rows."""

import os

import pytest
from pyspark.sql import functions as F

from houndstar.operators.checks import Check, failing_rows, run_checks
from houndstar.plans import duckdb_sql, suite
from tests.compare import assert_same

CASES = {
    "staging_checks": (suite.staging_checks, duckdb_sql.STAGING_CHECKS),
    "score_table_checks": (suite.score_table_checks, duckdb_sql.SCORE_TABLE_CHECKS),
    "dimension_checks": (suite.dimension_checks, duckdb_sql.DIMENSION_CHECKS),
    "fact_measure_checks": (suite.fact_measure_checks, duckdb_sql.FACT_MEASURE_CHECKS),
    "bridge_checks": (suite.bridge_checks, duckdb_sql.BRIDGE_CHECKS),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_model_checks_match_duckdb(spark, data_root, name, scale):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root, scale)
    assert_same(fn(spark, data_dir), data_dir, sql)


def test_suite_has_77_checks_and_4_warn():
    checks = [c for cs in suite.full_suite().values() for c in cs]
    assert len(checks) == 77
    assert sum(c.severity == "warn" for c in checks) == 4


def test_run_quality_checks_covers_every_check(spark, sf001):
    res = suite.run_quality_checks(spark, sf001).collect()
    assert len(res) == 77
    assert {r.status for r in res} <= {"pass", "warn", "fail"}


def _rows(spark):
    # Made-up rows that pass and fail each kind of check.
    return spark.createDataFrame(
        [(1, "a", 5, 3), (2, "b", 1, 2), (2, None, None, 0), (None, "a", 7, 7), (3, "", 9, 1)],
        "k bigint, s string, x bigint, y bigint")


def test_each_kind_passes_and_fails(spark):
    df = _rows(spark)
    parent = spark.createDataFrame([(1,), (2,)], "k bigint")
    checks = [
        Check("nn", "not_null", ("k",)),
        Check("uq", "unique", ("k",)),
        Check("acc", "accepted_values", ("s",), {"values": ["a", "b"]}),
        Check("rel", "relationship", ("k",), {"to": "p", "field": "k"}),
        Check("btw", "between", ("x",), {"min": 1, "max": 7}),
        Check("len", "length_between", ("s",), {"min": 1, "max": 1}),
        Check("set", "in_set", ("s",), {"values": ["a", "b"]}),
        Check("pair", "pair_greater", ("x", "y"), {"or_equal": True}),
        Check("expr", "expression", (), {"expression": "x > y"}, severity="warn"),
        Check("cu", "compound_unique", ("k", "s")),
        Check("uc", "unique_combination", ("s",)),
        Check("rc", "row_count_between", (), {"min": 1, "max": 4}),
        Check("eq", "equal_rowcount", (), {"to": "p"}),
        Check("mean", "mean_between", ("x",), {"min": 4, "max": 6}),
        Check("med", "median_between", ("x",), {"min": 6, "max": 7}),
        Check("ty", "type", ("k",), {"type": "int64"}),
        Check("tyin", "type_in", ("s",), {"types": ["int64"]}),
        Check("cols", "columns_ordered", (), {"columns": ["k", "x", "s", "y"]}),
        Check("cov", "coverage", ("k",), {"to": "p", "ratio": 0.8}),
        Check("scoped", "not_null", ("x",), where="k = 1"),
    ]
    got = {r.check: (r.failures, r.status) for r in run_checks(df, checks, {"p": parent}).collect()}
    assert got == {
        "nn": (1, "fail"), "uq": (1, "fail"), "acc": (1, "fail"), "rel": (1, "fail"),
        "btw": (1, "fail"), "len": (1, "fail"), "set": (2, "fail"), "pair": (1, "fail"),
        "expr": (2, "warn"), "cu": (0, "pass"), "uc": (1, "fail"), "rc": (1, "fail"),
        "eq": (3, "fail"), "mean": (0, "pass"), "med": (0, "pass"), "ty": (0, "pass"),
        "tyin": (1, "fail"), "cols": (2, "fail"), "cov": (0, "pass"), "scoped": (0, "pass"),
    }


def test_empty_table(spark):
    df = spark.createDataFrame([], "k bigint, x double")
    parent = spark.createDataFrame([(1,)], "k bigint")
    checks = [Check("nn", "not_null", ("k",)), Check("uq", "unique", ("k",)),
              Check("rc", "row_count_between", (), {"min": 1, "max": 4}),
              Check("med", "median_between", ("x",), {"min": 0, "max": 9}),
              Check("cov", "coverage", ("k",), {"to": "p"})]
    got = {r.check: r.failures for r in run_checks(df, checks, {"p": parent}).collect()}
    assert got == {"nn": 0, "uq": 0, "rc": 1, "med": 1, "cov": 1}


def test_failing_rows_of_unique_check(spark):
    df = _rows(spark)
    rows = failing_rows(df, Check("uq", "unique", ("k",))).collect()
    assert len(rows) == 2 and all(r.check == "uq" for r in rows)


def test_store_check_failures_writes_flagged_rows(spark, sf001, scratch_dir):
    stored = suite.store_check_failures(spark, sf001, os.path.join(scratch_dir, "checks"))
    results = spark.read.parquet(os.path.join(scratch_dir, "checks", "results"))
    flagged = {(r.model, r.check) for r in results.where(F.col("status") != "pass").collect()}
    assert {(r.model, r.check) for r in stored.select("model", "check").distinct().collect()} == flagged
