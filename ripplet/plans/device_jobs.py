"""Jobs over the ``device_readings`` stream and the static ``device_types`` catalog.

Types compare exactly everywhere (``Thermo`` and ``thermo `` are their own groups, null is a
group of its own, and null joins nothing). Joins with the catalog leave the strategy to
Catalyst: the catalog's file statistics make it a broadcast side while it stays small, and a
shuffled join beyond that.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ripplet.functions.time import MICROS_PER_SECOND, micros
from ripplet.session import local_path, run_folder, ship_package
from ripplet.sinks import writers
from ripplet.sinks.batch_table import BatchTable, VersionedTable
from ripplet.sinks.committed import read_committed, write_committed
from ripplet.sources.tables import read_table, stream_table, table_schema
from ripplet.streaming import runner, ticks
from ripplet.streaming.keyed import TickedState

READINGS = "device_readings"
CATALOG = "device_types"
READING_COLUMNS = ["device", "device_type", "signal", "reading_date", "received_at"]


def _readings(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None
              ) -> DataFrame:
    return stream_table(spark, tables, READINGS, max_files_per_trigger=max_files_per_trigger)


def _catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, CATALOG)


def _append(spark: SparkSession, job: str, stream: DataFrame, run_id: str | None) -> DataFrame:
    folder = run_folder(spark, job, run_id)
    out = BatchTable(f"{folder}/out")
    runner.run_batches(stream, out, f"{folder}/checkpoint")
    return out.rows(spark)


def signal_above(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings whose signal is a number strictly above ``threshold`` (null and NaN fail)."""
    return readings.where((F.col("signal") > threshold) & ~F.isnan("signal"))


def device_signal_filter(spark: SparkSession, tables: str, run_id: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The device of every reading with signal above 10."""
    stream = signal_above(_readings(spark, tables, max_files_per_trigger)).select("device")
    return _append(spark, "device_signal_filter", stream, run_id)


def _update_mode(spark: SparkSession, job: str, stream: DataFrame, keys: list[str],
                 run_id: str | None) -> DataFrame:
    folder = run_folder(spark, job, run_id)
    out = VersionedTable(f"{folder}/totals", keys)
    runner.run_batches(stream, out, f"{folder}/checkpoint", output_mode="update")
    return out.read(spark)


def device_type_running_count(spark: SparkSession, tables: str, run_id: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row count per device type, emitted in update mode; the latest update per type
    is the result."""
    counts = (_readings(spark, tables, max_files_per_trigger).groupBy("device_type")
              .agg(F.count(F.lit(1)).alias("total")))
    return _update_mode(spark, "device_type_running_count", counts, ["device_type"], run_id)


def device_type_running_avg(spark: SparkSession, tables: str, run_id: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running mean of non-null signals per device type (NaN if any counted signal is NaN)."""
    avgs = (_readings(spark, tables, max_files_per_trigger).groupBy("device_type")
            .agg(F.avg("signal").alias("avg_signal")))
    return _update_mode(spark, "device_type_running_avg", avgs, ["device_type"], run_id)


def device_stream_sql_count(spark: SparkSession, tables: str, run_id: str | None = None,
                            max_files_per_trigger: int | None = None,
                            view: str = "device_readings_stream") -> DataFrame:
    """Row count of the stream, written as SQL over a temporary view of the stream."""
    _readings(spark, tables, max_files_per_trigger).createOrReplaceTempView(view)
    counted = spark.sql(f"SELECT count(*) AS total FROM {view}")
    folder = run_folder(spark, "device_stream_sql_count", run_id)
    out = VersionedTable(f"{folder}/snapshots")
    runner.run_batches(counted, out, f"{folder}/checkpoint", output_mode="complete")
    return out.read(spark)


def device_type_static_join(spark: SparkSession, tables: str, run_id: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings whose type is in the catalog, with the catalog's category and alert level."""
    joined = _readings(spark, tables, max_files_per_trigger).join(
        _catalog(spark, tables), "device_type", "inner")
    return _append(spark, "device_type_static_join",
                   joined.select(*READING_COLUMNS, "category", "alert_level"), run_id)


def device_readings_keep_all_outer(spark: SparkSession, tables: str, run_id: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Every reading, with category and alert level when its type is in the catalog."""
    joined = _readings(spark, tables, max_files_per_trigger).join(
        _catalog(spark, tables), "device_type", "left")
    return _append(spark, "device_readings_keep_all_outer",
                   joined.select(*READING_COLUMNS, "category", "alert_level"), run_id)


def device_types_keep_all_outer(spark: SparkSession, tables: str, run_id: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Every catalog row, with each reading that matches it, or once with nulls if none ever
    does. Spark cannot keep the unmatched side of a static table in a streaming join, so each
    batch records its matches and the view adds the catalog rows no batch matched."""
    catalog = _catalog(spark, tables)
    folder = run_folder(spark, "device_types_keep_all_outer", run_id)
    matches = BatchTable(f"{folder}/matches")

    def handle(batch: DataFrame, batch_id: int) -> None:
        matches.write(catalog.join(batch, "device_type", "inner"), batch_id)

    runner.run_batches(_readings(spark, tables, max_files_per_trigger), handle,
                       f"{folder}/checkpoint")
    matched = matches.rows(spark)
    unmatched = catalog.join(matched.select("device_type").distinct(), "device_type", "left_anti")
    cols = ["device_type", "category", "alert_level", "device", "signal", "reading_date",
            "received_at"]
    return matched.select(*cols).unionByName(unmatched, allowMissingColumns=True).select(*cols)


def device_window_static_join(spark: SparkSession, tables: str, run_id: str | None = None,
                              max_files_per_trigger: int | None = None, length: str = "21 seconds",
                              slide: str = "3 seconds") -> DataFrame:
    """Every 3 s, the readings of the trailing 21 s joined to the catalog: one row per window
    end and matching reading (each reading falls in seven windows)."""
    windows = _readings(spark, tables, max_files_per_trigger).select(
        F.window("received_at", length, slide).end.alias("window_end"), *READING_COLUMNS)
    joined = windows.join(_catalog(spark, tables).select("device_type", "category"),
                          "device_type", "inner")
    return _append(spark, "device_window_static_join",
                   joined.select("window_end", "device", "device_type", "signal", "received_at",
                                 "category"), run_id)


def device_type_count_snapshots(spark: SparkSession, tables: str, run_id: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """After every batch, the complete running count per type is written as a snapshot that takes the
    place of the previous one. A replayed batch rewrites its own."""
    counts = (_readings(spark, tables, max_files_per_trigger).groupBy("device_type")
              .agg(F.count(F.lit(1)).alias("total")))
    folder = run_folder(spark, "device_type_count_snapshots", run_id)
    snapshots = VersionedTable(f"{folder}/snapshots")
    runner.run_batches(counts, snapshots, f"{folder}/checkpoint", output_mode="complete")
    return snapshots.read(spark)


def device_alert_readings(spark: SparkSession, tables: str, run_id: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings whose signal is above the alert level of their type in the catalog (types
    without an alert level, null and NaN signals never alert)."""
    catalog = _catalog(spark, tables).select("device_type", "alert_level")
    alerts = (_readings(spark, tables, max_files_per_trigger).join(catalog, "device_type", "inner")
              .where((F.col("signal") > F.col("alert_level")) & ~F.isnan("signal"))
              .select("device", "device_type", "signal", "received_at", "alert_level"))
    return _append(spark, "device_alert_readings", alerts, run_id)


DEVICE_STATE = "struct<first_at: timestamp, last_at: timestamp, signal_at: timestamp, signal: double, gap: double>"


def _next_device_state(state: Column, tick: Column) -> Column:
    """A device's state after a tick: the newest real signal, and the longest time between two readings."""
    newer = tick["signal_at"].isNotNull() & (state["signal_at"].isNull() | (
        F.struct(tick["signal_at"], tick["signal"]) > F.struct(state["signal_at"], state["signal"])))
    between = (micros(tick["first_at"]) - micros(state["last_at"])) / F.lit(float(MICROS_PER_SECOND))
    return F.struct(state["first_at"].alias("first_at"), F.greatest(state["last_at"], tick["last_at"]).alias("last_at"),
                    *[F.when(newer, tick[c]).otherwise(state[c]).alias(c) for c in ("signal_at", "signal")],
                    F.greatest(state["gap"], tick["gap"], F.when(between > 0, between)).alias("gap"))


def device_state_hourly(spark: SparkSession, tables: str, run_id: str | None = None,
                        max_files_per_trigger: int | None = None, tick_seconds: float = 3600.0) -> DataFrame:
    """At the end of every hour of arrivals, the state of every device that has ever reported: its latest
    reading, its latest real signal, and its longest silence between two readings.

    Each batch sums up a device's readings by hour, so a busy device is spread over tasks, and folds the hours
    into the states that the batch before it left. Readings come in order of arrival; those from before a
    device's latest one are taken for repeats, which change nothing.
    """
    folder = run_folder(spark, "device_state_hourly", run_id)
    out = BatchTable(f"{folder}/out")
    states = TickedState(f"{folder}/states", StructField("device", StringType()),
                         StructType.fromDDL(f"state {DEVICE_STATE}")["state"].dataType, _next_device_state, tick_seconds)
    real = F.col("signal").isNotNull() & ~F.isnan("signal")

    def advance(batch: DataFrame, batch_id: int) -> None:
        last = states.known(spark, batch_id).select("device", F.col("state.last_at").alias("known_until"))
        new = (batch.select("device", "received_at", "signal").join(last, "device", "left")
               .where("known_until is null or received_at >= known_until"))
        new = ticks.with_tick(new, "received_at", tick_seconds)
        before = F.lag("received_at").over(Window.partitionBy("device", "tick_end").orderBy("received_at"))
        silence = (micros("received_at") - micros("before")) / F.lit(float(MICROS_PER_SECOND))
        latest = F.max(F.when(real, F.struct("received_at", "signal")))
        summaries = new.withColumn("before", before).groupBy("device", "tick_end").agg(F.struct(
            F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
            latest["received_at"].alias("signal_at"), latest["signal"].alias("signal"),
            F.max(F.when(silence > 0, silence)).alias("gap")).alias("summary")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            out.write(states.advance(summaries, batch_id).select(
                "tick_end", "device", F.col("state.last_at").alias("last_received_at"),
                F.col("state.signal").alias("last_signal"), F.col("state.gap").alias("longest_gap_seconds")), batch_id)
        finally:
            summaries.unpersist()

    runner.run_batches(_readings(spark, tables, max_files_per_trigger), advance, f"{folder}/checkpoint")
    return out.latest_per_key(spark, ["tick_end", "device"])


def device_daily_signal_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per device type and reading date: readings, real (non-null, non-NaN) signals, their
    mean, minimum and maximum, and the devices reporting (a batch job over the whole table)."""
    real = F.when(~F.isnan("signal"), F.col("signal"))
    return (read_table(spark, tables, READINGS)
            .groupBy("device_type", "reading_date")
            .agg(F.count(F.lit(1)).alias("readings"), F.count(real).alias("signals"),
                 F.avg(real).alias("avg_signal"), F.min(real).alias("min_signal"),
                 F.max(real).alias("max_signal"), F.count_distinct("device").alias("devices")))


FILE_FORMATS = ("parquet", "orc", "json", "csv")


def device_stream_file_sinks(spark: SparkSession, tables: str, run_id: str | None = None,
                             max_files_per_trigger: int | None = None,
                             formats: tuple[str, ...] = FILE_FORMATS) -> DataFrame:
    """Append the stream to one folder per format (each query with its own checkpoint) and
    return the Parquet folder read back."""
    folder = run_folder(spark, "device_stream_file_sinks", run_id)
    for fmt in formats:
        writers.stream_to_files(_readings(spark, tables, max_files_per_trigger), fmt,
                                f"{folder}/{fmt}", f"{folder}/checkpoint_{fmt}")
    return file_sink_contents(spark, tables, folder, "parquet")


def file_sink_contents(spark: SparkSession, tables: str, folder: str, fmt: str) -> DataFrame:
    """One format's folder of ``device_stream_file_sinks`` read back with the table's types."""
    return writers.read_files(spark, fmt, f"{folder}/{fmt}", table_schema(spark, tables, READINGS))


def observed_signal_sum(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """Write all readings to a table and, in the same pass, gather the row count and the sum
    of real (non-null, non-NaN) signals as observed metrics."""
    folder = run_folder(spark, "observed_signal_sum", run_id)
    seen = Observation("written")
    real = F.when(~F.isnan("signal"), F.col("signal"))
    (read_table(spark, tables, READINGS)
     .observe(seen, F.count(F.lit(1)).alias("rows_written"), F.sum(real).alias("signal_sum"))
     .write.mode("overwrite").parquet(f"{folder}/table"))
    metrics = seen.get
    return spark.createDataFrame([(metrics["rows_written"], metrics["signal_sum"])],
                                 "rows_written bigint, signal_sum double")


def device_partition_writer(spark: SparkSession, tables: str, run_id: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Hand every row of each batch, partition by partition, to an external writer (JSON-lines
    files per batch and partition) and read back what it received."""
    ship_package(spark)
    folder = run_folder(spark, "device_partition_writer", run_id)
    received = f"{folder}/received"
    writers.hand_to_writer(_readings(spark, tables, max_files_per_trigger),
                           writers.JsonLinesPartitionWriter(local_path(received)),
                           f"{folder}/checkpoint")
    schema = table_schema(spark, tables, READINGS)
    return (spark.read.schema(schema).option("timestampFormat", writers.TIMESTAMP_FORMAT)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl")
            .json(received))


def device_committed_batches(spark: SparkSession, tables: str, run_id: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Write the stream through a sink in which each batch appears whole or not at all, and read it back."""
    folder = run_folder(spark, "device_committed_batches", run_id)
    write_committed(_readings(spark, tables, max_files_per_trigger), f"{folder}/out", f"{folder}/checkpoint")
    return read_committed(spark, f"{folder}/out", table_schema(spark, tables, READINGS))


def type_count_messages(spark: SparkSession, tables: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count per type as ``key, value`` messages: key = device_type, value = JSON with
    the type and its count (update mode: one message per changed type and batch)."""
    counts = (_readings(spark, tables, max_files_per_trigger).groupBy("device_type")
              .agg(F.count(F.lit(1)).alias("count")))
    return writers.kafka_messages(counts, "device_type", ["device_type", "count"])


def kafka_count_sink(spark: SparkSession, tables: str, servers: str, topic: str,
                     run_id: str | None = None) -> None:
    """Publish the running counts per type to a Kafka topic."""
    folder = run_folder(spark, "kafka_count_sink", run_id)
    writers.write_kafka(type_count_messages(spark, tables), servers, topic,
                        f"{folder}/checkpoint")


def last_message_counts(messages: DataFrame) -> DataFrame:
    """For each key, the count carried by its last message (``key, count``)."""
    return messages.select("key", writers.json_field(F.col("value"), "device_type string, count long",
                                                     "count").alias("count"))


def device_alert_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Per device and type, the unbroken runs of readings above the type's alert level: start, end,
    moments and peak. Readings without a number or without an alert level are passed over; those
    received at the same instant are one moment with the highest signal.

    Runs are found within each hour first. Only an hour's first and last run can go on in another
    hour, so a busy device's whole series comes together as at most two rows an hour.
    """
    series = ["device", "device_type"]
    levels = read_table(spark, tables, CATALOG).where("alert_level is not null and not isnan(alert_level)")
    readings = read_table(spark, tables, READINGS).where("signal is not null and not isnan(signal)")
    moments = readings.join(levels, "device_type").groupBy(*series, "received_at").agg(
        F.max("signal").alias("peak_signal"), F.max(F.col("signal") > F.col("alert_level")).alias("high"))
    moments = moments.select(*series, "high", F.col("received_at").alias("started_at"),
                             F.col("received_at").alias("ended_at"), F.lit(1).alias("moments"), "peak_signal",
                             F.floor(micros("received_at") / (3600 * MICROS_PER_SECOND)).alias("hour"))
    merged = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
              F.sum("moments").alias("moments"), F.max("peak_signal").alias("peak_signal")]

    in_hour = Window.partitionBy(*series, "hour").orderBy("started_at")
    turned = F.coalesce(F.col("high") != F.lag("high").over(in_hour), F.lit(False))
    runs = moments.withColumn("turned", turned.cast("int")).withColumn("run", F.sum("turned").over(in_hour))
    runs = runs.groupBy(*series, "hour", "run", "high").agg(*merged).withColumn(
        "last", F.max("run").over(Window.partitionBy(*series, "hour")))
    at_edge = (F.col("run") == 0) | (F.col("run") == F.col("last"))

    in_series = Window.partitionBy(*series).orderBy("started_at")
    apart = (F.col("high") != F.lag("high").over(in_series)) | (F.col("hour") == F.lag("hour").over(in_series))
    joined = runs.where(at_edge).withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "episode", F.sum("apart").over(in_series)).where("high").groupBy(*series, "episode").agg(*merged)
    columns = [*series, "started_at", "ended_at", "moments", "peak_signal"]
    return runs.where(~at_edge & F.col("high")).select(*columns).unionByName(joined.select(*columns))


# The final results of the jobs above over the whole input, stated as SQL (DuckDB dialect,
# tables as views); the test suite compares each job with its statement.
DEVICE_SIGNAL_FILTER_SQL = "SELECT device FROM device_readings WHERE signal > 10 AND NOT isnan(signal)"

DEVICE_TYPE_RUNNING_COUNT_SQL = """
SELECT device_type, count(*) AS total FROM device_readings GROUP BY device_type"""

DEVICE_TYPE_RUNNING_AVG_SQL = """
SELECT device_type, avg(signal) AS avg_signal FROM device_readings GROUP BY device_type"""

DEVICE_STREAM_SQL_COUNT_SQL = "SELECT count(*) AS total FROM device_readings"

DEVICE_TYPE_STATIC_JOIN_SQL = """
SELECT r.device, r.device_type, r.signal, r.reading_date, r.received_at, t.category, t.alert_level
FROM device_readings r JOIN device_types t ON r.device_type = t.device_type"""

DEVICE_READINGS_KEEP_ALL_OUTER_SQL = """
SELECT r.device, r.device_type, r.signal, r.reading_date, r.received_at, t.category, t.alert_level
FROM device_readings r LEFT JOIN device_types t ON r.device_type = t.device_type"""

DEVICE_TYPES_KEEP_ALL_OUTER_SQL = """
SELECT t.device_type, t.category, t.alert_level, r.device, r.signal, r.reading_date, r.received_at
FROM device_types t LEFT JOIN device_readings r ON r.device_type = t.device_type"""

DEVICE_WINDOW_STATIC_JOIN_SQL = """
SELECT make_timestamp((epoch_us(r.received_at) // 3000000 + 1 + k) * 3000000) AS window_end,
       r.device, r.device_type, r.signal, r.received_at, t.category
FROM device_readings r JOIN device_types t ON r.device_type = t.device_type, range(7) s(k)"""

DEVICE_TYPE_COUNT_SNAPSHOTS_SQL = DEVICE_TYPE_RUNNING_COUNT_SQL

DEVICE_ROWS_SQL = "SELECT device, device_type, signal, reading_date, received_at FROM device_readings"

OBSERVED_SIGNAL_SUM_SQL = """
SELECT count(*) AS rows_written, sum(signal) FILTER (WHERE NOT isnan(signal)) AS signal_sum
FROM device_readings"""

DEVICE_ALERT_READINGS_SQL = """
SELECT r.device, r.device_type, r.signal, r.received_at, t.alert_level
FROM device_readings r JOIN device_types t ON r.device_type = t.device_type
WHERE r.signal > t.alert_level AND NOT isnan(r.signal)"""

DEVICE_DAILY_SIGNAL_STATS_SQL = """
SELECT device_type, reading_date, count(*) AS readings,
       count(signal) FILTER (WHERE NOT isnan(signal)) AS signals,
       avg(signal) FILTER (WHERE NOT isnan(signal)) AS avg_signal,
       min(signal) FILTER (WHERE NOT isnan(signal)) AS min_signal,
       max(signal) FILTER (WHERE NOT isnan(signal)) AS max_signal,
       count(DISTINCT device) AS devices
FROM device_readings GROUP BY device_type, reading_date"""

DEVICE_ALERT_EPISODES_SQL = """
WITH moments AS (
  SELECT device, device_type, received_at, max(signal) AS peak, bool_or(signal > alert_level) AS high
  FROM device_readings JOIN device_types USING (device_type)
  WHERE NOT isnan(signal) AND NOT isnan(alert_level) GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY device, device_type ORDER BY received_at)
            - row_number() OVER (PARTITION BY device, device_type, high ORDER BY received_at) AS run
  FROM moments)
SELECT device, device_type, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS moments, max(peak) AS peak_signal
FROM placed WHERE high GROUP BY device, device_type, run"""

DEVICE_STATE_HOURLY_SQL = """
WITH readings AS (SELECT DISTINCT device, received_at AS seen, signal,
                         (epoch_us(received_at) // 3600000000 + 1) * 3600000000 AS tick FROM device_readings),
times AS (
  SELECT device, seen, min(tick) AS tick, max(signal) FILTER (WHERE NOT isnan(signal)) AS signal,
         epoch_us(seen) - lag(epoch_us(seen)) OVER (PARTITION BY device ORDER BY seen) AS gap
  FROM readings GROUP BY device, seen),
per_tick AS (
  SELECT device, tick, max(seen) AS seen, max_by(signal, seen) FILTER (WHERE signal IS NOT NULL) AS signal,
         max(gap) AS gap FROM times GROUP BY device, tick),
dense AS (
  SELECT device, unnest(generate_series(min(tick), (SELECT max(tick) FROM readings), 3600000000)) AS tick
  FROM per_tick GROUP BY device)
SELECT make_timestamp(d.tick) AS tick_end, d.device, max(p.seen) OVER w AS last_received_at,
       last_value(p.signal IGNORE NULLS) OVER w AS last_signal, max(p.gap) OVER w / 1000000 AS longest_gap_seconds
FROM dense d LEFT JOIN per_tick p USING (device, tick)
WINDOW w AS (PARTITION BY d.device ORDER BY d.tick)"""
