"""Payloads without size limits, and streams over tables of several files."""

import os

import pytest
from houndstar.streaming.payloads import streaming_payload_quarantine
from houndstar.streaming.raw import streaming_load_counts


@pytest.mark.parametrize("query,table", [(streaming_load_counts, "breed_raw"), (streaming_payload_quarantine, "breed_payloads")])
def test_streams_read_tables_of_several_files(spark, data_root, scratch_dir, query, table):
    single = os.path.join(data_root, "sf0.001")
    spark.read.parquet(os.path.join(single, f"{table}.parquet")).repartition(4).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    rows = lambda folder: sorted(map(str, query(spark, folder).collect()))
    assert rows(scratch_dir) == rows(single) != []
