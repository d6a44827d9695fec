"""Parquet tables, read as static DataFrames or as file streams.

A table lives either as ``<folder>/<name>.parquet`` (one file) or as a directory of that name
holding many Parquet files. Static reads let Catalyst push filters and column pruning into the
scan; stream reads replay the files in modification-time order, at most
``max_files_per_trigger`` files per micro-batch, so batch size stays bounded at any scale.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


MAX_FILES_CONF = "spark.ripplet.stream.maxFilesPerTrigger"
MAX_BATCH_BYTES = 64 << 30  # of a micro-batch without a limit of files


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` in ``folder`` as a static DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def table_schema(spark: SparkSession, folder: str, name: str) -> StructType:
    return read_table(spark, folder, name).schema


def stream_table(spark: SparkSession, folder: str, name: str, *,
                 max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """The table ``name`` in ``folder`` as a streaming DataFrame.

    A single-file table is streamed through its parent folder with a file-name filter, since
    the file source only watches folders. Without ``max_files_per_trigger`` the session
    setting ``spark.ripplet.stream.maxFilesPerTrigger`` applies when present, so a replay of
    a large table is cut into bounded micro-batches.
    """
    if max_files_per_trigger is None:
        configured = spark.conf.get(MAX_FILES_CONF, None)
        max_files_per_trigger = int(configured) if configured else None
    schema = schema or table_schema(spark, folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    path = table_path(folder, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
