"""Reading input tables and publishing models.

Inputs are Parquet datasets named ``<name>.parquet`` under a data folder.
Views are published as temporary views (no rows stored). Each build writes its
marts to a folder of its own. Publishing a build only records that folder as
its environment's current one, so all marts change at once, readers never see
a half-written one, and a build that stops midway changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each environment's marts are tables of a database with this prefix and the environment's name.
CATALOG_PREFIX = "breeds_"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table; Catalyst prunes columns and pushes filters to it."""
    return spark.read.parquet(table_path(data_dir, name))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a lazily computed view that stores no rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


PUBLICATION_SCHEMA = "environment string, location string, published_at timestamp"


def publish_build(spark: SparkSession, warehouse: str, environment: str, location: str, marts: list[str]) -> None:
    """Make the marts below ``location`` the current ones of an environment.

    Tables of the same names in the catalog's database for the environment are
    pointed at them afterwards, for users of SQL.
    """
    row = spark.range(1).select(F.lit(environment).alias("environment"), F.lit(location).alias("location"), F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(os.path.join(warehouse, "_publications"))
    database = f"`{CATALOG_PREFIX}{environment}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for mart in marts:
        table, path = f"{database}.`{mart}`", os.path.join(location, mart).replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)


def published_mart(spark: SparkSession, warehouse: str, environment: str, name: str) -> DataFrame | None:
    """The current version of a mart, or None if its environment has none yet."""
    try:
        published = spark.read.schema(PUBLICATION_SCHEMA).parquet(os.path.join(warehouse, "_publications"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    location = published.where(F.col("environment") == environment).agg(F.max_by("location", "published_at")).first()[0]
    return None if location is None else spark.read.parquet(os.path.join(location, name))


def scratch_path(base: str, label: str) -> str:
    """A fresh, unique folder name under ``base`` for one run's files."""
    return os.path.join(base, f"{label}-{uuid.uuid4().hex}")
