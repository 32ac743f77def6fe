"""Shared pieces of the streaming jobs: file-source streams and running them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_stream(spark: SparkSession, folder: str, schema, name_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, oldest files first.

    File streams need a fixed schema; ``name_glob`` limits the files read.
    """
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder read as a stream.

    The table is a single file or a folder of part files, to which more may be
    added later. The one-letter pattern makes the stream list the path anew for
    each batch, whichever of the two it is.
    """
    schema = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).schema
    return read_stream(spark, os.path.join(data_dir, f"{name}.parque[t]"), schema)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
