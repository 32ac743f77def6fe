"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "houndstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in spark.checkpoint.dir.

    Jobs that cut lineage or keep streaming state put their files below it.
    The session must name one; a job never invents a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a folder shared by the cluster")
        # A single-machine session has no cluster folder to name; use a fresh local one.
        import tempfile

        path = tempfile.mkdtemp(prefix="houndstar-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per session.

    Steps that run Python inside tasks (grouped pandas functions, the archive
    writer) import it there. The package is zipped into the checkpoint folder
    when one is named, else next to the driver, and added with addPyFile.
    """
    import os
    import shutil
    import tempfile

    if spark.conf.get("houndstar.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base and "://" not in base:
        os.makedirs(base, exist_ok=True)
        target = tempfile.mkdtemp(prefix="houndstar-package-", dir=base)
    else:
        target = tempfile.mkdtemp(prefix="houndstar-package-")
    archive = shutil.make_archive(os.path.join(target, "houndstar"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="houndstar")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("houndstar.shipped", "true")


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand rows to Python in batches of about ``size`` bytes for jobs that run inside the block.

    Rows that hold whole files would otherwise fill batches of 64 MB or more,
    of which each Python worker holds several.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def freeze(df):
    """Save ``df`` to the shared checkpoint folder and continue from the saved rows.

    Used where a plan branches over the same input (an ordered scan reads its
    rows once for the rows themselves and once for the per-block summary):
    without it, each branch would recompute the input from the source tables.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
