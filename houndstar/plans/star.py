"""Entry points that build each model from the raw table in a data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected. Each mart is one scan of the raw table, one shuffle for the
deduplication and row-wise projections after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from houndstar.plans import models
from houndstar.sources.tables import read_table


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "breed_raw")


def stg_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging: latest raw row per breed id, trimmed, blanks as NULL, ranges parsed."""
    return models.staging_model(raw_table(spark, data_dir))


def family_friendly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon scores, flag and category of every staged breed."""
    return models.score_model(stg_breeds(spark, data_dir))


def dim_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breed dimension with scores and weight class."""
    return models.dimension_from_staging(stg_breeds(spark, data_dir))


def fact_breed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and midpoint of life span, weight and height."""
    return models.fact_model(stg_breeds(spark, data_dir))


def dim_temperaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperament bridge: one title-cased trait per row."""
    return models.bridge_model(stg_breeds(spark, data_dir))


def breeds_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension and fact columns of every breed with a non-NULL id."""
    return models.dimension_with_fact(stg_breeds(spark, data_dir))
