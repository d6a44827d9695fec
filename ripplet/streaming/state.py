"""Keyed state kept by Structured Streaming's state store.

``first_arrivals`` keeps one row per key, the earliest to arrive, as a native aggregation
(no Python), and forgets keys once an event-time watermark passes them when there is one.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Start the queries inside this block on the RocksDB state store, which keeps large or
    long-lived keyed state on local disk and checkpoints it incrementally. The provider is
    recorded in each query's checkpoint at its first start; the session setting is restored
    afterwards so other queries keep theirs."""
    before = spark.conf.get(PROVIDER_CONF, None)
    spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER_CONF)
        else:
            spark.conf.set(PROVIDER_CONF, before)


def first_arrivals(stream: DataFrame, keys: Sequence[str], arrival: str,
                   columns: Sequence[str]) -> DataFrame:
    """Per key, the first row to arrive (smallest ``arrival``), as a native streaming aggregate.

    Run it in update mode. Each micro-batch emits the keys it touched with their first row
    (``first``) plus ``_new``: true only for keys first seen in this batch. Every row is stamped
    with its micro-batch's timestamp (constant within a batch and kept on replay), and a key
    is new exactly when the earliest and latest stamps it has seen are equal. The state is one
    aggregation buffer per key in the state store; with a watermark on a key column (event
    time) Spark drops keys behind it and rows that arrive behind it.
    """
    stamped = stream.withColumn("_batch_ts", F.current_timestamp())
    return stamped.groupBy(*keys).agg(
        F.min_by(F.struct(*columns), arrival_order(arrival, columns)).alias("first"),
        (F.min("_batch_ts") == F.max("_batch_ts")).alias("_new"))


def arrival_order(arrival: str, columns: Sequence[str]):
    """Order of arrival; rows that arrived at the same instant are ranked by their other
    columns (nulls first), so the kept row does not depend on partitioning."""
    return F.struct(arrival, *[c for c in columns if c != arrival])


def new_first_rows(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """From a batch of ``first_arrivals`` updates, the first rows of keys new in that batch."""
    return updates.where("_new").select(*[F.col("first")[c].alias(c) for c in columns])
