"""A folder of micro-batch outputs, partitioned by batch id and written idempotently.

Every micro-batch replaces exactly its own ``batch_id=N`` partition (dynamic partition
overwrite), so a batch that Spark replays after a failure rewrites the same rows instead of
appending them twice. The partition is staged and moved into place when the write commits, so
a reader sees a batch whole or not at all.

Views over the folder give the usual result shapes:

- ``rows``: everything ever emitted (append-mode results, per-batch partial counts),
- ``latest_per_key``: the newest row per key (update-mode results).

``VersionedTable`` keeps only the current state of a result that changes with every batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COL = "batch_id"
_LOG_SCHEMA = StructType([StructField("turn", LongType()), StructField("since", LongType())])


class BatchTable:
    def __init__(self, path: str, schema: StructType | None = None, fmt: str = "parquet"):
        self.path = path
        self.schema = schema
        self.fmt = fmt

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.schema is None:
            self.schema = df.schema
        (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL)
         .format(self.fmt)
         .save(self.path))

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write(df, batch_id)

    def _full_schema(self) -> StructType:
        if self.schema is None:
            raise ValueError(f"no schema known for {self.path}")
        fields = [f for f in self.schema.fields if f.name != BATCH_COL]
        return StructType(fields + [StructField(BATCH_COL, LongType(), True)])

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows with their ``batch_id``. Without a known schema (a restarted run that had
        nothing new to write) the schema is read from the files."""
        try:
            if self.schema is None:
                return spark.read.format(self.fmt).load(self.path)
            return spark.read.schema(self._full_schema()).format(self.fmt).load(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return spark.createDataFrame([], self._full_schema())

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).drop(BATCH_COL)

    def last_batch(self, spark: SparkSession) -> int | None:
        """Highest batch id written so far (read from the partition values)."""
        return self.read(spark).agg(F.max(BATCH_COL)).first()[0]

    def latest_per_key(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """For update-mode output: per key, the row from the newest batch that emitted it."""
        return latest_per_key(self.read(spark), keys)


class VersionedTable:
    """A result table that every micro-batch changes, kept small however long the stream runs.

    With ``keys``, a batch writes only the rows that it changes. After ``compact_every`` batches the
    whole table is written once, and later changes start from there. Without keys, every batch writes the whole
    table. Files lie in three slots that are used in turn, each cleared when its turn comes: so at most three
    whole tables exist, and a reader has at least one full turn to finish.

    Every batch ends with an entry in a log that names the slot it belongs to. Readers follow the newest entry, so
    they see a batch whole or not at all, and a batch that is replayed writes the same again.
    """

    SLOTS = 3

    def __init__(self, path: str, keys: list[str] | None = None, compact_every: int = 20,
                 schema: StructType | None = None):
        self.path, self.keys, self.schema = path, keys, schema
        self.compact_every = compact_every if keys else 1
        self._newest: Row | None = None  # the entry that this object wrote last

    def _entry(self, spark: SparkSession, before: int | None = None) -> Row | None:
        """The newest entry of the log, or the newest of a batch before ``before``."""
        if self._newest is None or before is not None and self._newest[BATCH_COL] >= before:
            log = reduce(DataFrame.unionByName, [BatchTable(f"{self.path}/log_{slot}", _LOG_SCHEMA).read(spark)
                                                 for slot in range(self.SLOTS)])
            log = log if before is None else log.where(F.col(BATCH_COL) < before)
            return log.orderBy(F.desc(BATCH_COL)).first()
        return self._newest

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Put the rows of ``df`` in place of those with the same keys (of all, without keys)."""
        spark = df.sparkSession
        if self.schema is None:
            self.schema = df.schema
        last = self._entry(spark, before=batch_id)
        fresh = last is None or batch_id - last["since"] >= self.compact_every
        turn, since = (last["turn"] + 1 if last else 0, batch_id) if fresh else (last["turn"], last["since"])
        if self.keys and fresh:
            self._as_of(spark, last).write.mode("overwrite").parquet(f"{self.path}/whole_{turn % self.SLOTS}")
        entry = spark.range(1).select(F.lit(turn).cast("long").alias("turn"), F.lit(since).cast("long").alias("since"))
        for rows, name in ((df, "changes"), (entry, "log")):
            (rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "static" if fresh else "dynamic")
             .partitionBy(BATCH_COL).parquet(f"{self.path}/{name}_{turn % self.SLOTS}"))
        self._newest = Row(turn=turn, since=since, batch_id=batch_id)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write(df, batch_id)

    def _as_of(self, spark: SparkSession, entry: Row | None) -> DataFrame:
        if entry is None:
            if self.schema is None:
                raise ValueError(f"no schema known for {self.path}")
            return spark.createDataFrame([], self.schema)
        slot, batch_id = entry["turn"] % self.SLOTS, entry[BATCH_COL]
        whole = spark.read.parquet(f"{self.path}/whole_{slot}") if self.keys else None
        changes = BatchTable(f"{self.path}/changes_{slot}", self.schema or whole and whole.schema).read(spark)
        if not self.keys:
            return changes.where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        return latest_per_key(changes.where(F.col(BATCH_COL) <= batch_id).unionByName(
            whole.withColumn(BATCH_COL, F.lit(-1).cast("long"))), self.keys)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table as the newest batch left it, or as it was before the batch ``before``."""
        return self._as_of(spark, self._entry(spark, before))


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row from the newest batch that wrote it."""
    values = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*[F.col("_v")[c].alias(c) if c in values else F.col(c)
                           for c in rows.columns if c != BATCH_COL])
