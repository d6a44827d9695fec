"""Distributed running totals (prefix sums) over an ordered key.

A window ordered over the whole table would move every row into one task. Instead the order
key is cut into fixed buckets: each bucket computes its own running total in parallel, the
per-bucket totals (one row per bucket) get a running total of their own, recursively with
wider buckets, and the offset of each bucket is added back with an equi-join on the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: str, value: str, out: str,
                  buckets: Sequence[int] = (3_600_000_000, 30 * 86_400_000_000)) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows whose ``order`` is at most this row's.

    ``order`` is a long (or timestamp, taken in epoch microseconds) and is unique per row.
    ``buckets`` are bucket widths in order units, from fine to coarse; the last level runs as a
    single ordered window over its few bucket rows.
    """
    key = "_order_key"
    is_ts = dict(df.dtypes)[order].startswith("timestamp")
    keyed = df.withColumn(key, F.unix_micros(F.col(order).cast("timestamp")) if is_ts
                          else F.col(order).cast("long"))
    return _prefix(keyed, key, value, out, list(buckets)).drop(key)


def _prefix(df: DataFrame, key: str, value: str, out: str, buckets: list[int]) -> DataFrame:
    upto_here = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if not buckets:
        return df.withColumn(out, F.sum(value).over(upto_here))
    width = buckets[0]
    level = len(buckets)
    bucket, within, offset = f"_bucket{level}", f"_within{level}", f"_offset{level}"
    bucket_key, bucket_total, through = f"_bkey{level}", f"_btotal{level}", f"_through{level}"
    within_bucket = (Window.partitionBy(bucket).orderBy(key)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (df.withColumn(bucket, _floor(F.col(key), width))
            .withColumn(within, F.sum(value).over(within_bucket)))
    totals = rows.groupBy(bucket).agg(F.sum(value).alias(bucket_total))
    totals = _prefix(totals.withColumn(bucket_key, F.col(bucket)), bucket_key, bucket_total,
                     through, buckets[1:])
    offsets = totals.select(bucket, (F.col(through) - F.col(bucket_total)).alias(offset))
    return (rows.join(offsets, bucket)
            .withColumn(out, F.col(within) + F.col(offset))
            .drop(bucket, within, offset))


def _floor(c: Column, width: int) -> Column:
    return c - F.pmod(c, F.lit(width))
