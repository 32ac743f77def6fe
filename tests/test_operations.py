"""Check-run and run-log queries against DuckDB, plus the approximate and sequential ones."""

import math
import os

import pandas as pd
import pytest

from houndstar.plans import duckdb_sql, operations
from tests.compare import assert_same

CASES = {
    "summarize_check_results": (operations.summarize_check_results, duckdb_sql.SUMMARIZE_CHECK_RESULTS),
    "quality_gate": (operations.quality_gate, duckdb_sql.QUALITY_GATE),
    "latest_check_status": (operations.latest_check_status, duckdb_sql.LATEST_CHECK_STATUS),
    "check_flakiness": (operations.check_flakiness, duckdb_sql.CHECK_FLAKINESS),
    "dev_prod_status_diff": (operations.dev_prod_status_diff, duckdb_sql.DEV_PROD_STATUS_DIFF),
    "alert_matches": (operations.alert_matches, duckdb_sql.ALERT_MATCHES),
    "ingest_health_by_month": (operations.ingest_health_by_month, duckdb_sql.INGEST_HEALTH_BY_MONTH),
    "run_log_daily_counts": (operations.run_log_daily_counts, duckdb_sql.RUN_LOG_DAILY_COUNTS),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, name, scale):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root, scale)
    assert_same(fn(spark, data_dir), data_dir, sql)


def _brute_force_notifications(data_dir):
    from tests.compare import duckdb_rows
    cols, rows = duckdb_rows(data_dir, duckdb_sql.ALERT_MATCHES)
    m = pd.DataFrame(rows, columns=cols)
    pol = pd.read_parquet(os.path.join(data_dir, "alert_policies.parquet")).set_index("policy_name")
    out = {}
    for name, g in m.groupby("policy_name"):
        g = g.sort_values(["logged_at", "insert_id"])
        limit = pd.Timedelta(seconds=int(pol.loc[name, "rate_limit_s"]))
        last = None
        for iid, t in zip(g.insert_id, g.logged_at):
            if last is None or t - last[1] >= limit:
                last = (iid, t)
                out[(name, iid)] = 0
            else:
                out[(name, last[0])] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_alert_notifications_equal_sequential_scan(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = {(r.policy_name, r.insert_id): r.suppressed
           for r in operations.alert_notifications(spark, data_dir).collect()}
    assert got == _brute_force_notifications(data_dir)


def test_rate_limit_bursts_on_made_up_matches(spark):
    # Made-up matches: one policy, limit 10 s, with a burst longer than the limit.
    ts = [0, 3, 9, 10, 12, 19, 21, 40, 41, 52]
    rows = [("p", f"i{t:03d}", (pd.Timestamp("2025-01-01") + pd.Timedelta(seconds=t)).to_pydatetime(), 10) for t in ts]
    m = spark.createDataFrame(rows, "policy_name string, insert_id string, logged_at timestamp, rate_limit_s bigint")
    got = sorted((r.insert_id, r.suppressed) for r in operations.rate_limited(m).collect())
    assert got == [("i000", 2), ("i010", 2), ("i021", 0), ("i040", 1), ("i052", 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_percentiles_within_rank_tolerance(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    res = pd.read_parquet(os.path.join(data_dir, "check_results.parquet")).drop_duplicates(
        ["invocation_id", "unique_id"])
    got = {r.unique_id: r for r in operations.check_duration_percentiles(spark, data_dir).collect()}
    assert set(got) == set(res.unique_id)
    for uid, g in res.groupby("unique_id"):
        vals = sorted(g.execution_time)
        n = len(vals)
        assert got[uid].n == n
        for q, v in ((0.5, got[uid].p50), (0.95, got[uid].p95)):
            rank = math.ceil(q * n)
            lo = vals[max(1, math.floor(rank - 0.01 * n)) - 1]
            hi = vals[min(n, math.ceil(rank + 0.01 * n)) - 1]
            assert lo <= v <= hi


def test_rate_limit_with_ties_and_without_limit(spark):
    # Made-up events: ties in time, a burst longer than the limit, an exact-limit gap and a zero limit.
    base = pd.Timestamp("2025-01-01")
    rows = [("p", f"i{k:02d}", (base + pd.Timedelta(seconds=t)).to_pydatetime(), 10)
            for k, t in enumerate([0, 0, 3, 9, 10, 10, 12, 19, 21, 31, 40, 41, 52, 52])]
    rows += [("z", f"z{k}", (base + pd.Timedelta(seconds=k // 2)).to_pydatetime(), 0) for k in range(3)]
    ev = spark.createDataFrame(rows, "policy_name string, insert_id string, logged_at timestamp, rate_limit_s bigint")
    got = sorted((r.policy_name, r.insert_id, r.suppressed) for r in operations.rate_limited(ev).collect())
    want, last = [], {}
    for policy, ident, at, limit in rows:
        if policy not in last or (at - last[policy]).total_seconds() >= limit:
            want.append([policy, ident, 0])
            last[policy] = at
        else:
            want[-1][2] += 1
    assert got == [tuple(w) for w in want]


@pytest.mark.parametrize("name", ["ingest_health_by_month", "run_log_daily_counts"])
def test_utc_dates_ignore_session_time_zone(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    fn, sql = CASES[name]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        rows = fn(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    from tests.compare import duckdb_rows, normalise
    assert normalise(rows) == normalise(duckdb_rows(data_dir, sql)[1])


def test_require_publish_stops_blocked_runs(spark, sf001):
    gate = operations.quality_gate(spark, sf001)
    rows = gate.collect()
    ok = next(r.invocation_id for r in rows if r.publish)
    bad = next(r.invocation_id for r in rows if not r.publish)
    operations.require_publish(gate, ok)
    with pytest.raises(operations.PublicationBlocked):
        operations.require_publish(gate, bad)
    with pytest.raises(operations.PublicationBlocked):
        operations.require_publish(gate, "no-such-run")
