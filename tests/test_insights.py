import os
import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from houndstar.plans import audits, insights, operations, star
from tests.compare import assert_same, normalise

SQL = {
    "family_friendly_alternatives": (insights.family_friendly_alternatives, insights.FAMILY_FRIENDLY_ALTERNATIVES),
    "weight_lifespan_correlation": (insights.weight_lifespan_correlation, insights.WEIGHT_LIFESPAN_CORRELATION),
    "weight_class_audit": (insights.weight_class_audit, insights.WEIGHT_CLASS_AUDIT),
    "lexicon_change_impact": (insights.lexicon_change_impact, insights.LEXICON_CHANGE_IMPACT),
    "check_failure_incidents": (operations.check_failure_incidents, operations.CHECK_FAILURE_INCIDENTS),
    "missed_ingest_days": (audits.missed_ingest_days, audits.MISSED_INGEST_DAYS),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same(SQL[name][0](spark, data_dir), data_dir, SQL[name][1])


def plain_combinations(breeds):
    total, friendly = Counter(), Counter()
    for traits, is_friendly in breeds:
        for size in range(3, len(traits) + 1):
            for some in combinations(sorted(traits), size):
                total[some] += 1
                friendly[some] += bool(is_friendly)
    n = sum(bool(traits) for traits, _ in breeds)
    return {(", ".join(s), c, friendly[s]) for s, c in total.items() if c >= 2 and c * 1000 >= n}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_combinations_equal_a_count_of_all_sets(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    traits, flags = {}, {r.breed_id: r.is_family_friendly for r in star.dim_breed(spark, data_dir).collect() if r.breed_id is not None}
    for r in star.dim_temperaments(spark, data_dir).collect():
        traits.setdefault(r.breed_id, set()).add(r.temperament)
    want = plain_combinations([(traits.get(b, set()), f) for b, f in flags.items()])
    assert want and {tuple(r) for r in insights.trait_combinations(spark, data_dir).collect()} == want


def test_few_breeds_share_no_combination(spark):
    breeds = lambda *rows: spark.createDataFrame(rows, "traits array<string>, is_family_friendly boolean")
    assert insights.common_combinations(breeds((["a", "b", "c"], True), ([], False))).count() == 0
    same = insights.common_combinations(breeds((["a", "b", "c"], True), (["a", "b", "c"], None)))
    assert [tuple(r) for r in same.collect()] == [("a, b, c", 2, 1)]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_dashboard_table_holds_all_breeds_and_prunes_by_both_measures(spark, data_root, scale, scratch_dir):
    data_dir, path = os.path.join(data_root, scale), os.path.join(scratch_dir, "dashboard")
    table = insights.dashboard_table(spark, data_dir, path)
    wide = star.breeds_with_metrics(spark, data_dir)
    kept = [c for c in table.columns if c != "traits"]
    assert table.columns == insights.DASHBOARD_COLUMNS and normalise(table.select(kept).collect()) == normalise(wide.select(kept).collect())
    bridge = {(r.breed_id, r.temperament) for r in star.dim_temperaments(spark, data_dir).collect() if r.breed_id is not None}
    rows = table.collect()
    assert {(r.breed_id, t) for r in rows for t in r.traits} == bridge and all(r.traits == sorted(set(r.traits)) for r in rows)
    groups = []
    for file in (f for f in os.listdir(path) if f.endswith(".parquet")):
        meta = pq.ParquetFile(os.path.join(path, file)).metadata
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            groups.append((group.num_rows, {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}))
    assert sum(n for n, _ in groups) == len(rows)

    def rows_read(weight, years):
        """Rows in the parts of the table whose statistics don't rule a filter out."""
        asked = {"weight_kg_avg": (weight, weight + 5), "life_span_years_avg": (years, years + 1)}
        hit = lambda stats: all(stats[c].has_min_max and stats[c].min <= high and stats[c].max >= low for c, (low, high) in asked.items())
        return sum(n for n, stats in groups if hit(stats))

    zones = [rows_read(weight, years) for weight in range(2, 40, 6) for years in range(7, 17, 2)]
    assert max(zones) < len(rows) and (scale == "odd" or sum(zones) / len(zones) < 0.35 * len(rows))


def test_catalog_counts_every_column(spark, sf001):
    got = {(r.model, r.column_name): r for r in insights.model_catalog(spark, sf001).collect()}
    for model, build in {"breed_raw": star.raw_table, "dim_breed": star.dim_breed, "dim_temperaments": star.dim_temperaments}.items():
        table = build(spark, sf001)
        values = table.toPandas()
        assert [r.column_name for r in sorted((r for k, r in got.items() if k[0] == model), key=lambda r: r.position)] == table.columns
        for name, kind in table.dtypes:
            r = got[model, name]
            assert (r.data_type, r.n_rows, r.n_null) == (kind, len(values), int(values[name].isna().sum()))
    assert got["dim_breed", "origin"].depends_on == ["family_friendly_scores", "stg_breeds"] and got["breed_raw", "id"].depends_on == []
    assert len({m for m, _ in got}) == 6


@pytest.mark.parametrize("most", [10, 3, 0])
def test_only_breeds_of_many_traits_are_compared_one_by_one(spark, monkeypatch, most):
    rng = random.Random(3)
    rows = [(i, f"b{i}", sorted(rng.sample("abcdefgh", rng.randrange(6))), rng.random() < 0.5) for i in range(150)]
    want = set()
    for i, _, own, friendly in rows:
        near = sorted((-len({*own} & {*t}) / len({*own} | {*t}), j, n) for j, n, t, f in rows if f and {*own} & {*t})
        want |= {(i, rank, j, n, -s) for rank, (s, j, n) in enumerate(near[:3], 1) if not friendly}
    monkeypatch.setattr(insights, "MOST_TRAITS", most)
    compared, pairs = [], insights._compared_pairs
    monkeypatch.setattr(insights, "_compared_pairs", lambda *sets: compared.append(pairs(*sets).count()) or pairs(*sets))
    breeds = spark.createDataFrame(rows, "breed_id long, breed_name string, traits array<string>, is_family_friendly boolean")
    assert {tuple(r) for r in insights.nearest_family_friendly(breeds).collect()} == want
    assert (sum(compared) > 0) == (most < 5)
