"""Every model and dashboard query equals its DuckDB statement on the sample tables."""

import os

import pytest

from houndstar.plans import dashboard, duckdb_sql, star
from tests.compare import assert_same

CASES = {
    "stg_breeds": (star.stg_breeds, duckdb_sql.STG_BREEDS),
    "family_friendly_scores": (star.family_friendly_scores, duckdb_sql.FAMILY_FRIENDLY_SCORES),
    "dim_breed": (star.dim_breed, duckdb_sql.DIM_BREED),
    "fact_breed_metrics": (star.fact_breed_metrics, duckdb_sql.FACT_BREED_METRICS),
    "dim_temperaments": (star.dim_temperaments, duckdb_sql.DIM_TEMPERAMENTS),
    "longest_lived_top10": (dashboard.longest_lived_top10, duckdb_sql.LONGEST_LIVED_TOP10),
    "heaviest_top10": (dashboard.heaviest_top10, duckdb_sql.HEAVIEST_TOP10),
    "most_family_friendly_top10": (dashboard.most_family_friendly_top10, duckdb_sql.MOST_FAMILY_FRIENDLY_TOP10),
    "weight_class_distribution": (dashboard.weight_class_distribution, duckdb_sql.WEIGHT_CLASS_DISTRIBUTION),
    "temperament_frequency": (dashboard.temperament_frequency, duckdb_sql.TEMPERAMENT_FREQUENCY),
    "weight_vs_lifespan_zone": (dashboard.weight_vs_lifespan_zone, duckdb_sql.WEIGHT_VS_LIFESPAN_ZONE),
    "breeds_with_trait": (dashboard.breeds_with_trait, duckdb_sql.BREEDS_WITH_TRAIT),
    "trait_pair_counts": (dashboard.trait_pair_counts, duckdb_sql.TRAIT_PAIR_COUNTS),
    "breed_lookup": (dashboard.breed_lookup, duckdb_sql.BREED_LOOKUP),
    "score_category_distribution": (dashboard.score_category_distribution, duckdb_sql.SCORE_CATEGORY_DISTRIBUTION),
    "breed_group_profile": (dashboard.breed_group_profile, duckdb_sql.BREED_GROUP_PROFILE),
    "origin_country_profile": (dashboard.origin_country_profile, duckdb_sql.ORIGIN_COUNTRY_PROFILE),
    "weight_class_by_group": (dashboard.weight_class_by_group, duckdb_sql.WEIGHT_CLASS_BY_GROUP),
    "lexicon_term_hits": (dashboard.lexicon_term_hits, duckdb_sql.LEXICON_TERM_HITS),
    "mart_preview": (dashboard.mart_preview, duckdb_sql.MART_PREVIEW),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, name, scale):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root, scale)
    assert_same(fn(spark, data_dir), data_dir, sql)
