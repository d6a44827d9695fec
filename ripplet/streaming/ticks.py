"""Per-tick counting on arrival time, done per micro-batch and merged by key.

A tick labelled ``tick_end`` holds the rows stamped in ``[tick_end - length, tick_end)``,
aligned to the epoch. Micro-batches need not line up with ticks: each batch writes partial
counts per (tick, key) to a ``BatchTable`` (idempotent per batch id), and the result is the
sum of the partials per key. That needs no streaming state, is exact whatever the batch cut,
and survives restarts because the partials are the durable record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplet.functions.time import tick_end


def with_tick(df: DataFrame, ts: str, seconds: float, name: str = "tick_end") -> DataFrame:
    return df.withColumn(name, tick_end(ts, seconds))


def sum_partials(partials: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Merge per-batch partial counts into one row per key."""
    return partials.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def tick_range(spark: SparkSession, first_us: int, last_us: int, seconds: float,
               name: str = "tick_end") -> DataFrame:
    """Every tick end from ``first_us`` to ``last_us`` (epoch microseconds), generated in parallel."""
    step = int(round(seconds * 1_000_000))
    return spark.range(first_us, last_us + step, step).select(F.timestamp_micros("id").alias(name))


def bounds_micros(df: DataFrame, col: str) -> tuple[int | None, int | None]:
    """``(min, max)`` of a timestamp column in epoch microseconds, as two scalars."""
    us = F.unix_micros(F.col(col).cast("timestamp"))
    row = df.agg(F.min(us).alias("lo"), F.max(us).alias("hi")).first()
    return row["lo"], row["hi"]


def densify(spark: SparkSession, per_tick: DataFrame, seconds: float, fill: dict,
            name: str = "tick_end") -> DataFrame:
    """``per_tick`` with a row for every tick between its first and last, gaps filled."""
    lo, hi = bounds_micros(per_tick, name)
    if lo is None:
        return per_tick
    ticks = tick_range(spark, lo, hi, seconds, name)
    return ticks.join(per_tick, name, "left").fillna(fill)
