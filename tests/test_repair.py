import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from houndstar.plans import repair
from houndstar.sources.tables import published_mart
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_table_matches_duckdb(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same(repair.repair_raw_table(spark, data_dir), data_dir, repair.REPAIR_RAW_TABLE)


def test_repairs_lose_no_row_and_take_late_commits_back(spark, scratch_dir):
    raw = spark.createDataFrame([("a", "1", None), ("a", "1", None), ("b", "1", ""), ("c", "2", " x"), ("c", "2", " x"), ("d", "1.0", "y")],
                                "_dlt_id string, _dlt_load_id string, name string")
    log = lambda *rows: spark.createDataFrame(rows, "load_id string, status bigint")
    table = lambda name: sorted(tuple(r) for r in published_mart(spark, scratch_dir, "dev", name).collect())
    repair.repair_raw(raw, log(("1", 0), ("2", 1)), scratch_dir)
    repaired, aside = table(repair.REPAIRED), table(repair.SET_ASIDE)
    assert repaired == [("a", "1", None), ("b", "1", "")] and aside == [("c", "2", " x"), ("d", "1.0", "y")]
    repair.repair_raw(published_mart(spark, scratch_dir, "dev", repair.REPAIRED), log(("1", 0), ("2", 1)), scratch_dir)
    assert (table(repair.REPAIRED), table(repair.SET_ASIDE)) == (repaired, aside)
    repair.repair_raw(published_mart(spark, scratch_dir, "dev", repair.REPAIRED), log(("1", 0), ("2", 0)), scratch_dir)
    assert table(repair.REPAIRED) == [*repaired, ("c", "2", " x")] and table(repair.SET_ASIDE) == [("d", "1.0", "y")]


def test_a_stopped_repair_leaves_the_published_tables(spark, scratch_dir):
    raw = spark.createDataFrame([("a", "1"), ("b", "2")], "_dlt_id string, _dlt_load_id string")
    log = spark.createDataFrame([("1", 0)], "load_id string, status bigint")
    repair.repair_raw(raw, log, scratch_dir)
    broken = raw.withColumn("_dlt_id", F.expr("if(_dlt_load_id = '2', raise_error('stopped'), _dlt_id)"))
    with pytest.raises(Exception, match="stopped"):
        repair.repair_raw(broken, log, scratch_dir)
    assert [r._dlt_id for r in published_mart(spark, scratch_dir, "dev", repair.REPAIRED).collect()] == ["a"]
    assert [r._dlt_id for r in published_mart(spark, scratch_dir, "dev", repair.SET_ASIDE).collect()] == ["b"]


def test_absent_fields_agree_with_anything(spark):
    # Made-up records: fields that are absent, null, blank, or spread over two rows of the raw table.
    records = [{"id": 1, "name": "A"}, {"id": 1, "name": "A", "origin": None, "coat": {"length": "long"}}, {"id": 1, "name": "a"}, {"id": 1, "name": "A ", "origin": "X"},
               {"id": 1, "name": "A", "origin": "Y"}, {"id": 1, "origin": ""}, {"id": 2}, {"id": 3}, {"id": "1", "name": "Z"}, {"id": 1, "weight": {"metric": "3"}}, 7]
    landed = spark.createDataFrame([(1, "in/raw.json", json.dumps(records))], "payload_id bigint, file_name string, body string").selectExpr("*", "timestamp'2025-01-01' AS landed_at")
    raw = spark.createDataFrame([(1, "A", "X", "3"), (1, "B", "Y", None), (2, None, None, None), (None, "A", "Y", None)], "id bigint, name string, origin string, weight__metric string")
    rest = {c: F.lit(None).cast("string") for c in repair.COMPARED if c not in raw.columns}
    got = {(r.ordinal, r.id_known) for r in repair.lost_records(landed, raw.withColumns(rest)).collect()}
    assert got == {(2, True), (3, True), (4, True), (5, True), (7, False)}
