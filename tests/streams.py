"""Helpers to lay out small tables as replayable streams, one file per micro-batch."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ripplet.session import local_path, run_folder
from ripplet.sources.feed import LineFeedReader, LineFeedSource


def new_tables_folder(spark: SparkSession) -> str:
    return local_path(run_folder(spark, "test_tables"))


def add_batch(spark: SparkSession, folder: str, name: str, rows: list, schema: str) -> None:
    """Append one file holding ``rows`` to table ``name`` (a directory table), newer than any
    file already there, so a file stream reads it in a later batch."""
    target = os.path.join(folder, f"{name}.parquet")
    staging = os.path.join(folder, "_staging", uuid.uuid4().hex)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    os.makedirs(target, exist_ok=True)
    existing = [os.path.getmtime(os.path.join(target, f)) for f in os.listdir(target)]
    stamp = max(existing + [time.time()]) + 1
    for f in os.listdir(staging):
        if f.startswith("part-") and f.endswith(".parquet"):
            dest = os.path.join(target, f"batch-{len(existing):05d}-{f}")
            os.rename(os.path.join(staging, f), dest)
            os.utime(dest, (stamp, stamp))


def add_frame_batches(spark: SparkSession, folder: str, name: str, df: DataFrame, order: str,
                      batches: int) -> None:
    """Cut ``df`` into ``batches`` files by ranges of ``order`` and add them oldest first."""
    ordered = df.repartitionByRange(batches, order).sortWithinPartitions(order)
    parts = ordered.rdd.glom().map(lambda rows: [tuple(r) for r in rows]).collect()
    for rows in parts:
        if rows:
            add_batch(spark, folder, name, rows, df.schema)


def failing_feed(offset: int, marker: str) -> type[LineFeedSource]:
    """A line feed that breaks off once, at ``offset``; the file ``marker`` tells that it has."""
    class FailingReader(LineFeedReader):
        def read(self, partition):
            if partition.start <= offset < partition.end and not os.path.exists(marker):
                open(marker, "w").close()
                raise RuntimeError(f"feed interrupted at offset {offset}")
            yield from LineFeedReader.read(self, partition)

    class FailingFeed(LineFeedSource):
        @classmethod
        def name(cls) -> str:
            return "failing_line_feed"

        def streamReader(self, schema) -> FailingReader:
            return FailingReader(self.options)

    return FailingFeed
