"""Deduplication of the ``guid_events`` stream and the streaming-query progress log.

- ``guid_dedup``: one row per guid, the first to arrive, remembered forever.
- ``guid_time_dedup_watermark``: one row per (guid, event_time), with a 10-second watermark on
  event time bounding the state.
- ``query_progress_summary``: per query id, runs, batches, input rows, slowest trigger, last
  watermark and whether it failed, from JSON lines written by ``ProgressLog``.
"""

from __future__ import annotations

import json
import os
import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from ripplet.session import run_folder
from ripplet.sinks.batch_table import BatchTable
from ripplet.sources.tables import read_table, stream_table
from ripplet.streaming import runner, state

EVENTS = "guid_events"
EVENT_COLUMNS = ["guid", "event_time", "received_at", "kind", "payload"]


def _dedup(spark: SparkSession, stream: DataFrame, keys: list[str], job: str,
           run_id: str | None) -> DataFrame:
    folder = run_folder(spark, job, run_id)
    out = BatchTable(f"{folder}/out")
    updates = state.first_arrivals(stream, keys, "received_at", EVENT_COLUMNS)
    with state.rocksdb_state(spark):  # keys are kept for as long as the watermark allows
        runner.run_batches(updates,
                           lambda df, bid: out.write(state.new_first_rows(df, EVENT_COLUMNS), bid),
                           f"{folder}/checkpoint", output_mode="update")
    rows = out.rows(spark)
    # Guard: should two batches ever share a timestamp, a key could be emitted twice.
    firsts = rows.groupBy(*keys).agg(F.min_by(
        F.struct(*EVENT_COLUMNS), state.arrival_order("received_at", EVENT_COLUMNS)).alias("r"))
    return firsts.select(*[F.col("r")[c].alias(c) for c in EVENT_COLUMNS])


def guid_dedup(spark: SparkSession, tables: str, run_id: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per guid: its first arrival (earliest received_at); later rows dropped."""
    stream = stream_table(spark, tables, EVENTS, max_files_per_trigger=max_files_per_trigger)
    return _dedup(spark, stream.select(*EVENT_COLUMNS), ["guid"], "guid_dedup", run_id)


def guid_time_dedup_watermark(spark: SparkSession, tables: str, run_id: str | None = None,
                              max_files_per_trigger: int | None = None,
                              watermark: str = "10 seconds") -> DataFrame:
    """First arrival of every distinct (guid, event_time); keys are forgotten once the event-time
    watermark passes them and rows behind the watermark are dropped as late."""
    stream = (stream_table(spark, tables, EVENTS, max_files_per_trigger=max_files_per_trigger)
              .select(*EVENT_COLUMNS).withWatermark("event_time", watermark))
    return _dedup(spark, stream, ["guid", "event_time"], "guid_time_dedup_watermark", run_id)


def guid_resend_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per event kind: rows, distinct guids, distinct (guid, event_time) events, and the rows
    that repeat an event already seen (resends and copies) — what deduplication removes."""
    events = read_table(spark, tables, EVENTS)
    per_event = events.groupBy("kind", "guid", "event_time").agg(F.count(F.lit(1)).alias("n"))
    return per_event.groupBy("kind").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count_distinct("guid").alias("guids"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeats"))


# --------------------------------------------------------------------------------------------
# Progress log

class ProgressLog(StreamingQueryListener):
    """Writes every query event (started, progress, terminated) as one JSON line.

    Register it before the queries start (``spark.streams.addListener``) so no start event is
    missed. Events arrive on the driver; the file lives in the driver's file system.
    """

    def __init__(self, path: str):
        self.path = path
        self._lock = threading.Lock()
        os.makedirs(os.path.dirname(path), exist_ok=True)

    def _write(self, event: dict) -> None:
        with self._lock, open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps(event) + "\n")

    def onQueryStarted(self, event) -> None:
        self._write({"event": "started", "id": str(event.id), "runId": str(event.runId),
                     "name": event.name, "timestamp": event.timestamp})

    def onQueryProgress(self, event) -> None:
        self._write({"event": "progress", **json.loads(event.progress.json)})

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._write({"event": "terminated", "id": str(event.id), "runId": str(event.runId),
                     "timestamp": getattr(event, "timestamp", None), "exception": event.exception})


EVENT_LINE_SCHEMA = (
    "event string, id string, runId string, name string, timestamp string, batchId long, "
    "numInputRows long, durationMs struct<triggerExecution: long>, "
    "eventTime struct<watermark: string>, exception string, _corrupt_record string")


def parse_progress_lines(lines: DataFrame, required: tuple[str, ...] = ("id",)) -> tuple[DataFrame, DataFrame]:
    """Parse event lines (``value``) once per distinct line. Returns (events, set aside): lines that
    do not parse or lack a ``required`` field are set aside."""
    distinct = lines.select("value").distinct()
    parsed = distinct.select("value", F.from_json(
        "value", EVENT_LINE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record",
                                     "mode": "PERMISSIVE"}).alias("e"))
    ok = F.col("e").isNotNull() & F.col("e._corrupt_record").isNull()
    for name in required:
        ok &= F.col(f"e.{name}").isNotNull()
    events = parsed.where(ok).select("e.*").drop("_corrupt_record")
    return events, parsed.where(~ok | F.col("e").isNull()).select("value")


def summarize_progress(events: DataFrame) -> DataFrame:
    """One row per query id: name, runs, batches, input rows, slowest trigger, last watermark,
    failed. A batch reported more than once counts once, with its latest report."""
    ts = F.col("timestamp").cast("timestamp")
    progress = events.where(F.col("event") == "progress").withColumn("_ts", ts)
    kept = progress.groupBy("id", "batchId").agg(
        F.max_by(F.struct("numInputRows", F.col("durationMs.triggerExecution").alias("trigger_ms"),
                          F.col("eventTime.watermark").cast("timestamp").alias("watermark")),
                 "_ts").alias("r"))
    per_query = kept.groupBy("id").agg(
        F.count_distinct("batchId").alias("batches"),
        F.sum("r.numInputRows").alias("input_rows"),
        F.max("r.trigger_ms").alias("max_trigger_ms"),
        F.max("r.watermark").alias("last_watermark"))
    overall = events.groupBy("id").agg(
        F.max("name").alias("name"),
        F.count_distinct("runId").alias("runs"),
        F.max((F.col("event") == "terminated") & F.col("exception").isNotNull()).alias("failed"))
    return (overall.join(per_query, "id", "left")
            .select("id", "name", "runs",
                    F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
                    F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"),
                    F.col("max_trigger_ms").cast("bigint"), "last_watermark",
                    F.coalesce("failed", F.lit(False)).alias("failed")))


def query_progress_summary(spark: SparkSession, tables: str, run_id: str | None = None
                           ) -> DataFrame:
    """Summary per query of the event log table ``listener_log``; lines that do not parse are
    written to a quarantine table in the run folder."""
    folder = run_folder(spark, "query_progress_summary", run_id)
    events, bad = parse_progress_lines(read_table(spark, tables, "listener_log"))
    bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return summarize_progress(events)


def query_restart_history(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """Every run of every streaming query in the event log: when it ran, its batches, how many of them
    an earlier run of the query had processed, and whether it failed. Lines that do not parse or name
    no run are written to a quarantine table in the run folder."""
    folder = run_folder(spark, "query_restart_history", run_id)
    events, bad = parse_progress_lines(read_table(spark, tables, "listener_log"), required=("id", "runId"))
    bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    events = events.withColumn("at", F.col("timestamp").cast("timestamp"))
    runs = events.groupBy("id", "runId").agg(
        F.min(F.when(F.col("event") == "started", F.col("at"))).alias("started_at"),
        F.max("at").alias("last_seen_at"),
        F.max((F.col("event") == "terminated") & F.col("exception").isNotNull()).alias("failed"))
    batches = events.where("event = 'progress' and batchId is not null").select("id", "runId", "batchId").distinct()
    first = F.min("started_at").over(Window.partitionBy("id", "batchId"))
    counted = batches.join(runs, ["id", "runId"]).withColumn("first", first).groupBy("id", "runId").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("first") < F.col("started_at")).alias("repeated_batches"))
    return runs.join(counted, ["id", "runId"], "left").select(
        "id", F.col("runId").alias("run_id"), "started_at", "last_seen_at",
        F.coalesce("batches", F.lit(0)).alias("batches"),
        F.coalesce("repeated_batches", F.lit(0)).alias("repeated_batches"),
        F.coalesce("failed", F.lit(False)).alias("failed"))


def summarize_log_file(spark: SparkSession, path: str) -> DataFrame:
    """Summary of a JSON-lines file written by ``ProgressLog``."""
    events, _ = parse_progress_lines(spark.read.text(path, lineSep="\n"))
    return summarize_progress(events)


# The results of the jobs above over whole tables, all input in one batch, as SQL (DuckDB).
GUID_DEDUP_SQL = """
SELECT guid, event_time, received_at, kind, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY guid ORDER BY received_at, guid, event_time NULLS FIRST,
                                            kind NULLS FIRST, payload NULLS FIRST) AS n
  FROM guid_events)
WHERE n = 1"""

GUID_TIME_DEDUP_ONE_BATCH_SQL = """
SELECT guid, event_time, received_at, kind, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY guid, event_time ORDER BY received_at, guid,
                                            event_time NULLS FIRST, kind NULLS FIRST,
                                            payload NULLS FIRST) AS n
  FROM guid_events)
WHERE n = 1"""

QUERY_PROGRESS_SUMMARY_SQL = """
WITH lines AS (SELECT DISTINCT value FROM listener_log WHERE json_valid(value)),
ev AS (
  SELECT value->>'$.event' AS event, value->>'$.id' AS id, value->>'$.runId' AS run_id,
         value->>'$.name' AS name, CAST(value->>'$.timestamp' AS TIMESTAMPTZ) AS ts,
         CAST(value->>'$.batchId' AS BIGINT) AS batch_id,
         CAST(value->>'$.numInputRows' AS BIGINT) AS input_rows,
         CAST(value->>'$.durationMs.triggerExecution' AS BIGINT) AS trigger_ms,
         CAST(value->>'$.eventTime.watermark' AS TIMESTAMPTZ) AS watermark,
         value->>'$.exception' AS exception
  FROM lines WHERE value->>'$.id' IS NOT NULL),
kept AS (
  SELECT id, batch_id, arg_max(input_rows, ts) AS input_rows, arg_max(trigger_ms, ts) AS trigger_ms,
         arg_max(watermark, ts) AS watermark
  FROM ev WHERE event = 'progress' GROUP BY id, batch_id),
per_query AS (
  SELECT id, count(DISTINCT batch_id) AS batches, sum(input_rows) AS input_rows,
         max(trigger_ms) AS max_trigger_ms, max(watermark) AS last_watermark
  FROM kept GROUP BY id),
overall AS (
  SELECT id, max(name) AS name, count(DISTINCT run_id) AS runs,
         coalesce(bool_or(event = 'terminated' AND exception IS NOT NULL), false) AS failed
  FROM ev GROUP BY id)
SELECT o.id, o.name, o.runs, coalesce(p.batches, 0) AS batches,
       coalesce(p.input_rows, 0)::BIGINT AS input_rows, p.max_trigger_ms, p.last_watermark, o.failed
FROM overall o LEFT JOIN per_query p USING (id)"""

GUID_RESEND_STATS_SQL = """
SELECT kind, sum(n)::BIGINT AS rows, count(DISTINCT guid) AS guids, count(*) AS events,
       sum(n - 1)::BIGINT AS repeats
FROM (SELECT kind, guid, event_time, count(*) AS n FROM guid_events GROUP BY ALL)
GROUP BY kind"""

QUERY_RESTART_HISTORY_SQL = """
WITH ev AS (
  SELECT value->>'$.event' AS event, value->>'$.id' AS id, value->>'$.runId' AS run_id,
         CAST(value->>'$.timestamp' AS TIMESTAMPTZ) AS ts, value->>'$.batchId' AS batch_id,
         value->>'$.exception' AS exception
  FROM (SELECT DISTINCT value FROM listener_log WHERE json_valid(value))
  WHERE value->>'$.id' IS NOT NULL AND value->>'$.runId' IS NOT NULL),
runs AS (
  SELECT id, run_id, min(ts) FILTER (WHERE event = 'started') AS started_at, max(ts) AS last_seen_at,
         coalesce(bool_or(event = 'terminated' AND exception IS NOT NULL), false) AS failed
  FROM ev GROUP BY id, run_id),
batches AS (
  SELECT DISTINCT id, run_id, batch_id, started_at FROM ev JOIN runs USING (id, run_id)
  WHERE event = 'progress' AND batch_id IS NOT NULL)
SELECT r.id, r.run_id, r.started_at, r.last_seen_at,
       (SELECT count(*) FROM batches b WHERE b.id = r.id AND b.run_id = r.run_id) AS batches,
       (SELECT count(DISTINCT b.batch_id) FROM batches b JOIN batches o
        ON o.id = b.id AND o.batch_id = b.batch_id AND o.started_at < b.started_at
        WHERE b.id = r.id AND b.run_id = r.run_id) AS repeated_batches, r.failed
FROM runs r"""
