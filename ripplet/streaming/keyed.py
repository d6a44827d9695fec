"""State per key that every batch brings up to date, kept in a ``VersionedTable``.

Unlike the state store's, this state can be read while the stream runs, and a batch works on it with whole
DataFrames: a busy key is summed up in slices by many tasks before it meets its state. A batch reads the
state that the batch before it left, so a restart continues without reading old batches, and a batch that is
replayed gives the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType, TimestampType

from ripplet.functions.time import MICROS_PER_SECOND, micros
from ripplet.sinks.batch_table import VersionedTable

BEFORE_ALL = -1 << 63  # a time in microseconds before any other


class RunningTotals:
    """How often each key has occurred so far, starting from seeded totals."""

    def __init__(self, spark: SparkSession, path: str, key: StructField, seeds: dict | None = None):
        self.key = key.name
        self.seeds = spark.createDataFrame(list((seeds or {}).items()), StructType([key, StructField("seed", LongType())]))
        self.totals = VersionedTable(path, [self.key], schema=StructType([key, StructField("total", LongType())]))

    def number(self, rows: DataFrame, piece: str, order: list[str], batch_id: int) -> DataFrame:
        """``rows`` with ``total``: the occurrences of the row's key up to and including it. Rows count in the
        order of ``order``. The timestamp ``piece`` cuts the rows of busy keys into consecutive slices for different
        tasks. Rows without a ``piece`` count first, but are not returned."""
        spark = rows.sparkSession
        known = self.totals.read(spark, before=batch_id).withColumnRenamed("total", "_known")

        def with_start(keyed: DataFrame) -> DataFrame:
            return keyed.join(known, self.key, "left").join(self.seeds, self.key, "left").withColumn(
                "_start", F.coalesce("_known", "seed", F.lit(0)))

        counts = with_start(rows.groupBy(self.key).agg(F.count("*").alias("_n")))
        self.totals.write(counts.select(self.key, (F.col("_start") + F.col("_n")).alias("total")), batch_id)

        part = [self.key, "_slice"]
        in_slice = F.coalesce(F.when(F.col("_busy"), micros(piece)), F.lit(BEFORE_ALL))
        busy = self._busy(with_start(self.totals.read(spark)).select(self.key, (F.col("total") - F.col("_start")).alias("_n")))
        rows = rows.join(F.broadcast(busy), self.key, "left").withColumn("_slice", in_slice).drop("_busy")
        sizes = rows.groupBy(*part).agg(F.count("*").alias("_n"))
        earlier = Window.partitionBy(self.key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        reached = with_start(sizes).select(
            *part, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + F.col("_start")).alias("_before"))
        place = F.row_number().over(Window.partitionBy(*part).orderBy(*order))
        return rows.withColumn("_place", place).join(reached, part).where(F.col(piece).isNotNull()).withColumn(
            "total", F.col("_before") + F.col("_place")).drop("_place", "_before", "_slice")

    def _busy(self, counts: DataFrame) -> DataFrame:
        """Keys with more than a tenth of the rows that a task gets on average: at most ten per shuffle partition."""
        tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = counts.agg(F.sum("_n")).first()[0] or 0
        return counts.where(F.col("_n") > rows / (10 * tasks)).select(self.key, F.lit(True).alias("_busy"))


class TickedState:
    """A state per key, folded tick by tick, and what it was at the end of every tick.

    ``fold(state, summary)`` gives the next state from the last one and the summary of a key's rows in a
    tick, both structs of the type ``state``. A key's first summary is its first state.
    """

    def __init__(self, path: str, key: StructField, state: DataType, fold: Callable[[Column, Column], Column],
                 tick_seconds: float):
        self.key, self.fold, self.step = key.name, fold, int(tick_seconds * MICROS_PER_SECOND)
        self.states = VersionedTable(path, [self.key], schema=StructType([
            key, StructField("tick_end", TimestampType()), StructField("state", state)]))

    def known(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """``(key, tick_end, state)`` as the batch before ``batch_id`` left it."""
        return self.states.read(spark, before=batch_id)

    def advance(self, summaries: DataFrame, batch_id: int) -> DataFrame:
        """Fold a batch's ``summaries`` (key, tick_end, summary) into the states, and return ``(tick_end, key,
        state)`` of every key known so far for each tick since the last batch, also those without rows.

        The tick in which the last batch ended is returned again, since more of its rows may have come.
        """
        spark, known = summaries.sparkSession, self.known(summaries.sparkSession, batch_id)
        began, ended = known.agg(micros(F.max("tick_end"))).first()[0], summaries.agg(micros(F.max("tick_end"))).first()[0]
        ended = max(began or ended or 0, ended or began or 0)
        new = summaries.groupBy(self.key).agg(F.sort_array(F.collect_list(F.struct("tick_end", "summary"))).alias("new"))
        first = F.filter(F.array(F.struct("tick_end", "state")), lambda s: s["tick_end"].isNotNull())

        def follow(states: Column, tick: Column) -> Column:
            last = F.try_element_at(states, F.lit(-1))["state"]
            state = F.when(last.isNull(), tick["summary"]).otherwise(self.fold(last, tick["summary"]))
            return F.concat(states, F.array(F.struct(tick["tick_end"].alias("tick_end"), state.alias("state"))))

        kind = self.states.schema["state"].dataType.simpleString()
        states = F.aggregate(F.coalesce("new", F.array()), first.cast(f"array<struct<tick_end:timestamp,state:{kind}>>"),
                             lambda so_far, tick: follow(so_far, tick).cast(
                                 f"array<struct<tick_end:timestamp,state:{kind}>>"))
        followed = known.join(new, self.key, "full").select(
            self.key, "new", F.col("tick_end").isNotNull().alias("old"), states.alias("states"))
        self.states.write(followed.where("new is not null").select(
            self.key, F.element_at("states", -1)["tick_end"].alias("tick_end"),
            F.element_at("states", -1)["state"].alias("state")), batch_id)
        # A state holds until the tick before the key's next one. Two states of one tick: the later one counts.
        until = F.coalesce(micros(F.get("states", F.col("at") + 1)["tick_end"]) - self.step, F.lit(ended))
        since = F.when(F.col("old") & (F.col("at") == 0), F.greatest(micros("here.tick_end"), F.lit(began))).otherwise(
            micros("here.tick_end"))
        return (followed.select(self.key, "old", "states", F.posexplode("states").alias("at", "here"))
                .select(self.key, "here.state", since.alias("since"), until.alias("until")).where("since <= until")
                .select(F.explode(F.sequence("since", "until", F.lit(self.step))).alias("tick"), self.key, "state")
                .select(F.timestamp_micros("tick").alias("tick_end"), self.key, "state"))
