"""Figures that follow the loads equal those computed from the whole table, however the loads arrive."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from houndstar.plans import dashboard, models, star, trends
from tests.compare import normalise


def recount(raw, out):
    """The counts after each load, from scratch, in plain Python."""
    cleaned = models.clean_raw_rows(raw).where("breed_id IS NOT NULL")
    labelled = trends.chart_labels(cleaned.withColumn("_dlt_load_id", F.concat_ws(" ", "_dlt_load_id", "_dlt_id")))
    current, last = {}, Counter()
    rows = sorted((*r.load_id.split(" "), r.breed_id, r.is_family_friendly, tuple(map(tuple, r.labels))) for r in labelled.collect())
    for load in sorted({r[0] for r in rows}):
        current |= {r[2]: r[3:] for r in rows if r[0] == load}
        counts = Counter()
        for friendly, labels in current.values():
            for chart, label in labels:
                counts[chart, label, "all"] += 1
                counts[chart, label, "friendly"] += bool(friendly)
        for chart, label in {k[:2] for k in counts.keys() | last.keys()}:
            now = [(counts[chart, label, x], last[chart, label, x]) for x in ("all", "friendly")]
            if any(a != b for a, b in now):
                out.append((load, chart, label, now[0][0], now[1][0]))
        last = counts
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_recounting_after_every_load(spark, data_root, scale, scratch_dir):
    data_dir = os.path.join(data_root, scale)
    raw = star.raw_table(spark, data_dir)
    want = sorted(recount(raw, []))
    assert sorted(map(tuple, trends.dashboard_history(spark, data_dir).collect())) == want
    # The same when loads come one after another, and rows of old ones late.
    loads = sorted(r[0] for r in raw.select("_dlt_load_id").distinct().collect())
    early = raw.where("_dlt_id < 'M'")
    for seen in (early.where(F.col("_dlt_load_id") <= loads[len(loads) // 3]), early, raw):
        assert trends.count_new_loads(seen, scratch_dir) > 0
    assert trends.count_new_loads(raw, scratch_dir) == 0
    assert sorted(map(tuple, trends.count_history(scratch_dir, spark).collect())) == want


def test_last_values_are_the_dashboards(spark, sf001):
    last = {}
    for r in sorted(trends.dashboard_history(spark, sf001).collect()):
        last[r.chart, r.label] = (r.n_breeds, r.n_family_friendly)
    want = {("weight_class", r[0]): tuple(r)[1:] for r in dashboard.weight_class_distribution(spark, sf001).collect()}
    want |= {("temperament", r[0]): tuple(r)[1:] for r in dashboard.temperament_frequency(spark, sf001).collect()}
    assert {k: v for k, v in last.items() if v != (0, 0)} == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_drift_is_within_its_error_bounds(spark, data_root, scale, scratch_dir):
    data_dir = os.path.join(data_root, scale)
    raw = star.raw_table(spark, data_dir)
    got = {r.load_id: r for r in trends.feed_drift(spark, data_dir).collect()}
    rows = models.clean_raw_rows(raw).select("_dlt_load_id", "breed_id", *[c for m in ("weight_kg", "life_span_years") for c in (f"{m}_min", f"{m}_max")]).toPandas()
    loads = sorted(rows._dlt_load_id.unique())
    assert sorted(got) == loads
    for i in range(0, len(loads), 7):
        window, r = loads[max(0, i - 29):i + 1], got[loads[i]]
        inside = rows[rows._dlt_load_id.isin(window)]
        assert (r.n_loads, r.n_rows) == (len(window), len(inside))
        assert abs(r.n_ids_approx - inside.breed_id.nunique()) <= 0.05 * inside.breed_id.nunique()
        for m, median in (("weight_kg", r.median_weight_kg), ("life_span_years", r.median_life_span_years)):
            values = ((inside[f"{m}_min"] + inside[f"{m}_max"]) / 2).dropna().sort_values().tolist()
            n = len(values)
            assert median is None if not n else values[max(int(0.48 * n), 1) - 1] <= median <= values[min(-int(-0.52 * n // 1), n) - 1]


def test_new_loads_alone_are_summarised(spark, sf001, scratch_dir):
    raw = star.raw_table(spark, sf001)
    loads = sorted(r[0] for r in raw.select("_dlt_load_id").distinct().collect())
    assert trends.summarize_new_loads(raw.where(F.col("_dlt_load_id") < loads[-2]), scratch_dir) == len(loads) - 2
    assert trends.summarize_new_loads(raw, scratch_dir) == 2
    assert trends.summarize_new_loads(raw, scratch_dir) == 0
    stored = trends.drift_windows(trends._stored(spark, scratch_dir, trends.SUMMARY_SCHEMA))
    exact = ["load_id", "n_loads", "n_rows"]
    assert normalise(stored.select(*exact).collect()) == normalise(trends.feed_drift(spark, sf001).select(*exact).collect())
