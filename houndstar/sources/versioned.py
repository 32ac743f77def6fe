"""Parquet tables that jobs running again and again keep current.

:class:`VersionedTable` is replaced by whole versions, with a commit log. Each write goes to its own folder ``v=<version>`` and becomes visible only
when its version is appended to the ``_commits`` log, so readers never see a
half-written table and a retried write of the same version simply replaces
the uncommitted folder. :class:`ChangedRows` takes the changed rows of a
stream's micro-batches.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.commits = os.path.join(path, "_commits")

    def _commit_log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version bigint").parquet(self.commits)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def current_version(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest one below ``before``."""
        log = self._commit_log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        # One number: the newest committed version.
        return log.agg(F.max("version")).first()[0]

    def already_committed(self, version: int) -> bool:
        """True when ``version`` (or a later one) is committed: a retried batch has nothing to do."""
        v = self.current_version()
        return v is not None and v >= version

    def current(self, before: int | None = None) -> DataFrame:
        """The newest committed version (below ``before`` when given), or an empty table."""
        v = self.current_version(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.path, f"v={v}"))

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` and then record the version as committed."""
        df.write.mode("overwrite").parquet(os.path.join(self.path, f"v={version}"))
        self.record(version)

    def record(self, version: int) -> None:
        """Append ``version`` to the commit log."""
        self.spark.createDataFrame([(int(version),)], "version bigint").write.mode("append").parquet(self.commits)


class AppendLog:
    """Rows appended once per micro-batch, in one folder per batch, with a commit log.

    A retried batch overwrites its own folder; readers see only committed
    batches, so no batch is counted twice and none is lost.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.commits = VersionedTable(spark, os.path.join(path, "_batches"), "version bigint")

    def committed(self, before: int | None = None) -> list[int]:
        log = self.commits._commit_log()
        if log is None:
            return []
        if before is not None:
            log = log.where(F.col("version") < before)
        # One row per committed micro-batch.
        return sorted({r[0] for r in log.distinct().collect()})

    def already_committed(self, batch_id: int) -> bool:
        return batch_id in self.committed()

    def rows(self, before: int | None = None) -> DataFrame:
        batches = self.committed(before)
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        paths = [os.path.join(self.path, f"batch={b}") for b in batches]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}"))
        self.spark.createDataFrame([(int(batch_id),)], "version bigint").write.mode("append").parquet(
            self.commits.commits)


class ChangedRows:
    """A table of which each micro-batch writes only the rows that it changed, to a folder of its own.

    Changed rows carry whole current values, as Spark's state gives them in
    update mode. A batch that runs again replaces its own folder. Readers take
    the newest row of each key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

    def current(self) -> DataFrame:
        try:
            rows = self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], self.schema)
            raise
        columns = [c for c in rows.columns if c != "batch_id"]
        newest = rows.groupBy(*[F.col(k).alias(f"__{k}") for k in self.keys]).agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
        return newest.select("row.*")
