"""Streaming word and line counts over the ``sms_lines`` stream.

Every job reads the table as a file stream, runs until the available input is used up, and
returns its result as a DataFrame read back from the job's output folder. Outputs and
checkpoints live under the session's checkpoint root (``ripplet.session.run_folder``); pass
the same ``run_id`` again to resume a stopped run from its checkpoint.

The restartable blacklist word count (``BlacklistWordCount``) is the flagship: it tokenizes,
counts per one-second arrival tick, drops blacklisted words, keeps a log entry for every tick
(empty ones included) and a running total of dropped words, and resumes without doubling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from ripplet.functions.time import MICROS_PER_SECOND, micros, tick_end
from ripplet.operators import words
from ripplet.operators.running import running_total
from ripplet.session import run_folder
from ripplet.sinks.batch_table import BatchTable, VersionedTable
from ripplet.sources.tables import stream_table
from ripplet.streaming import runner, ticks
from ripplet.streaming.keyed import RunningTotals

LINES = "sms_lines"
MOST_CUT_TICKS = 100_000  # ticks in several batches that are told apart from the others; with more, all are added up


def _stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_table(spark, tables, LINES, max_files_per_trigger=max_files_per_trigger)


# --------------------------------------------------------------------------------------------
# Flagship: per-tick word counts with a blacklist, a tick log and a dropped total.

class BlacklistWordCount:
    """Restartable per-tick word count with a blacklist.

    Each micro-batch writes two partial tables keyed by batch id: kept word counts per
    (tick, word) and a per-tick summary (lines, words, dropped occurrences). Replaying a batch
    overwrites its own partition, so nothing is counted twice; the views sum the partials.
    """

    def __init__(self, spark: SparkSession, tables: str, run_id: str | None = None,
                 tick_seconds: float = 1.0, blacklist: Iterable[str] = words.DEFAULT_BLACKLIST,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.tables = tables
        self.tick_seconds = tick_seconds
        self.blacklist_words = tuple(blacklist)
        self.max_files_per_trigger = max_files_per_trigger
        self.folder = run_folder(spark, "blacklist_word_count", run_id)
        self.counts_table = BatchTable(f"{self.folder}/counts")
        self.log_table = BatchTable(f"{self.folder}/tick_log")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        blacklist = words.blacklist_table(spark, self.blacklist_words)
        lines = ticks.with_tick(batch.select("received_at", "body"), "received_at",
                                self.tick_seconds).select("tick_end", "body")
        # The log needs numbers of words only, so it adds up lines instead of keeping the counts of all words. It is
        # written first, since it tells which ticks have counts from several batches.
        found = F.when(F.col("tick_end").isNotNull(), words.split_words("body"))
        listed = F.filter(found, lambda word: word.isin(*self.blacklist_words))
        self.log_table.write(lines.groupBy("tick_end").agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.array_size(found)), F.lit(0)).alias("words"),
            F.coalesce(F.sum(F.array_size(listed)), F.lit(0)).alias("dropped")), batch_id)
        per_word = words.count_by(words.word_occurrences(lines, keep=["tick_end"]), "tick_end", "word")
        self.counts_table.write(words.drop_blacklisted(per_word, blacklist), batch_id)

    def run(self, trigger: str = "available_now") -> BlacklistWordCount:
        stream = _stream(self.spark, self.tables, self.max_files_per_trigger)
        runner.run_batches(stream, self._handle, f"{self.folder}/checkpoint", trigger=trigger)
        return self

    def counts(self) -> DataFrame:
        """``(tick_end, word, total)`` for every tick and kept word.

        Only ticks that lie in several batches have counts to add up, usually those in which a batch ended.
        """
        parts, keys = self.counts_table.rows(self.spark), ["tick_end", "word"]
        cut = self.log_table.rows(self.spark).where("tick_end IS NOT NULL").groupBy("tick_end").agg(
            F.count(F.lit(1)).alias("batches")).where("batches > 1").select("tick_end", F.lit(True).alias("cut"))
        if cut.count() > MOST_CUT_TICKS:
            return ticks.sum_partials(parts, keys, ["total"])
        marked = parts.join(F.broadcast(cut), "tick_end", "left").withColumn(
            "cut", F.col("cut").isNotNull() | F.col("tick_end").isNull())
        return marked.where(~F.col("cut")).select(*keys, "total").unionByName(
            ticks.sum_partials(marked.where("cut"), keys, ["total"]))

    def tick_log(self) -> DataFrame:
        """One row per tick from the first to the last, empty ticks included:
        ``tick_end, lines, words, kept, dropped, dropped_total``."""
        per_tick = ticks.sum_partials(self.log_table.rows(self.spark), ["tick_end"],
                                      ["lines", "words", "dropped"])
        dense = ticks.densify(self.spark, per_tick, self.tick_seconds,
                              {"lines": 0, "words": 0, "dropped": 0})
        dense = dense.withColumn("kept", F.col("words") - F.col("dropped"))
        return running_total(dense, "tick_end", "dropped", "dropped_total").select(
            "tick_end", "lines", "words", "kept", "dropped",
            F.col("dropped_total").cast("bigint").alias("dropped_total"))

    def dropped(self) -> DataFrame:
        """``(tick_end, dropped, dropped_total)`` per tick."""
        return self.tick_log().select("tick_end", "dropped", "dropped_total")


def blacklist_word_count(spark: SparkSession, tables: str, run_id: str | None = None,
                         **options) -> DataFrame:
    """Per one-second tick, kept word totals (blacklist a, b, c removed)."""
    return BlacklistWordCount(spark, tables, run_id, **options).run().counts()


def dropped_word_total(spark: SparkSession, tables: str, run_id: str | None = None,
                       **options) -> DataFrame:
    """Per one-second tick, blacklisted occurrences dropped and their running total."""
    return BlacklistWordCount(spark, tables, run_id, **options).run().dropped()


# --------------------------------------------------------------------------------------------
# Per-tick counts that reset every tick.

def _per_batch_partials(spark: SparkSession, tables: str, job: str, partial: Callable,
                        keys: list[str], run_id: str | None, max_files_per_trigger: int | None,
                        arrange: Callable[[DataFrame], DataFrame] = lambda partials: partials) -> DataFrame:
    """The sums per ``keys`` of what ``partial`` counts in each batch, after ``arrange`` has dealt out the counts."""
    folder = run_folder(spark, job, run_id)
    table = BatchTable(f"{folder}/partials")
    stream = _stream(spark, tables, max_files_per_trigger)
    runner.run_batches(stream, lambda df, bid: table.write(partial(df), bid),
                       f"{folder}/checkpoint")
    return ticks.sum_partials(arrange(table.rows(spark)), keys, ["total"])


def tick_word_count(spark: SparkSession, tables: str, run_id: str | None = None,
                    max_files_per_trigger: int | None = None, tick_seconds: float = 1.0) -> DataFrame:
    """Per arrival tick, the count of every word in it; counts reset every tick."""
    def partial(batch: DataFrame) -> DataFrame:
        lines = ticks.with_tick(batch.select("received_at", "body"), "received_at", tick_seconds)
        return words.count_by(words.word_occurrences(lines, keep=["tick_end"]), "tick_end", "word")
    return _per_batch_partials(spark, tables, "tick_word_count", partial, ["tick_end", "word"],
                               run_id, max_files_per_trigger)


def tick_line_count(spark: SparkSession, tables: str, run_id: str | None = None,
                    max_files_per_trigger: int | None = None, tick_seconds: float = 1.0) -> DataFrame:
    """Per one-second arrival tick, how often each exact line occurs."""
    def partial(batch: DataFrame) -> DataFrame:
        lines = ticks.with_tick(batch, "received_at", tick_seconds)
        return words.count_by(lines.select("tick_end", F.col("body").alias("line")), "tick_end", "line")
    return _per_batch_partials(spark, tables, "tick_line_count", partial, ["tick_end", "line"],
                               run_id, max_files_per_trigger)


def batch_sql_word_totals(spark: SparkSession, tables: str, run_id: str | None = None,
                          max_files_per_trigger: int | None = None, tick_seconds: float = 1.0
                          ) -> DataFrame:
    """Per one-second tick, word totals computed with SQL over a view of each batch's words.

    The view is registered in the batch's own session, the one that can see it.
    """
    def partial(batch: DataFrame) -> DataFrame:
        lines = ticks.with_tick(batch, "received_at", tick_seconds)
        words.word_occurrences(lines, keep=["tick_end"]).createOrReplaceTempView("batch_words")
        return batch.sparkSession.sql(
            "SELECT tick_end, word, count(*) AS total FROM batch_words GROUP BY tick_end, word")
    return _per_batch_partials(spark, tables, "batch_sql_word_totals", partial,
                               ["tick_end", "word"], run_id, max_files_per_trigger)


def trailing_window_word_totals(spark: SparkSession, tables: str, run_id: str | None = None,
                                max_files_per_trigger: int | None = None,
                                slide_seconds: int = 10, slides: int = 3) -> DataFrame:
    """Every 10 s of arrival time, word totals over the trailing 30 s (windows by end).

    Words are counted once per 10 s; a window adds up the counts of its ``slides``. The counts are dealt out by word
    and span of time, so that all windows that end in a span are added up where its counts are.
    """
    step, span_seconds = slide_seconds * MICROS_PER_SECOND, 100 * slides * slide_seconds

    def partial(batch: DataFrame) -> DataFrame:
        lines = ticks.with_tick(batch, "received_at", slide_seconds)
        return words.count_by(words.word_occurrences(lines, keep=["tick_end"]), "tick_end", "word")

    def by_span(counts: DataFrame) -> DataFrame:
        tick = micros("tick_end")
        # The last windows with these words may end in the next span.
        spans = F.array_distinct(F.array(*[tick_end(F.timestamp_micros(end), span_seconds)
                                           for end in (tick, tick + (slides - 1) * step)]))
        return counts.where("tick_end IS NOT NULL").withColumn("span", F.explode(spans)).repartition("span", "word")

    counts = _per_batch_partials(spark, tables, "trailing_window_word_totals", partial, ["span", "word", "tick_end"],
                                 run_id, max_files_per_trigger, by_span).withColumn("tick", micros("tick_end"))
    by_tick = Window.partitionBy("span", "word").orderBy("tick")
    sums = {f"total_{i}": F.sum("total").over(by_tick.rangeBetween((i + 1 - slides) * step, 0)) for i in range(slides)}
    ends = [c for i in range(slides) for c in (F.col("tick") + i * step, F.col(f"total_{i}"))]
    # Each window comes from the last tick in it that has the word: the one whose next tick is after the window's end.
    windows = counts.withColumns({"next_tick": F.lead("tick").over(by_tick), **sums}).select(
        "span", "word", "next_tick", F.stack(F.lit(slides), *ends).alias("end", "total")).where(
        "next_tick IS NULL OR end < next_tick").withColumn("window_end", F.timestamp_micros("end"))
    return windows.where(tick_end("window_end", span_seconds) == F.col("span")).select("window_end", "word", "total")


def hourly_word_state_snapshot(spark: SparkSession, tables: str, run_id: str | None = None,
                               max_files_per_trigger: int | None = None,
                               tick_seconds: float = 3600.0) -> DataFrame:
    """At every hourly arrival tick, every word seen so far with its total up to that tick.

    The stream records per-batch counts per (tick, word) plus the ticks that hold lines; the
    snapshot view gives each word a row for every tick from its first to the last tick and a
    running total per word (a window per word over at most the number of ticks).
    """
    folder = run_folder(spark, "hourly_word_state_snapshot", run_id)
    counts = BatchTable(f"{folder}/word_counts")
    line_ticks = BatchTable(f"{folder}/line_ticks")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = ticks.with_tick(batch.select("received_at", "body"), "received_at", tick_seconds
                                ).select("tick_end", "body").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts.write(words.count_by(words.word_occurrences(lines, keep=["tick_end"]),
                                        "tick_end", "word"), batch_id)
            line_ticks.write(words.count_by(lines, "tick_end", name="lines"), batch_id)
        finally:
            lines.unpersist()

    runner.run_batches(_stream(spark, tables, max_files_per_trigger), handle,
                       f"{folder}/checkpoint")
    per_tick = ticks.sum_partials(counts.rows(spark), ["tick_end", "word"], ["total"])
    _, last_us = ticks.bounds_micros(line_ticks.rows(spark), "tick_end")
    if last_us is None:
        return per_tick
    step = F.expr(f"make_dt_interval(0, 0, 0, {tick_seconds})")
    firsts = per_tick.groupBy("word").agg(F.min("tick_end").alias("first_tick"))
    dense = firsts.select("word", F.explode(F.sequence(
        "first_tick", F.timestamp_micros(F.lit(last_us)), step)).alias("tick_end"))
    upto = (Window.partitionBy("word").orderBy("tick_end")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (dense.join(per_tick, ["word", "tick_end"], "left")
            .select("tick_end", "word",
                    F.sum(F.coalesce("total", F.lit(0))).over(upto).cast("bigint").alias("total")))


# --------------------------------------------------------------------------------------------
# Running totals since the start of the stream.

def _word_counts_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None
                        ) -> DataFrame:
    occurrences = words.word_occurrences(_stream(spark, tables, max_files_per_trigger))
    return words.count_by(occurrences, "word")


def running_word_count(spark: SparkSession, tables: str, run_id: str | None = None,
                       max_files_per_trigger: int | None = None, trigger: str = "available_now"
                       ) -> DataFrame:
    """Running word totals. Every trigger writes the totals that it changes to a table that holds the
    newest total of each word."""
    folder = run_folder(spark, f"running_word_count/{trigger.replace(' ', '_')}", run_id)
    totals = VersionedTable(f"{folder}/totals", ["word"])
    runner.run_batches(_word_counts_stream(spark, tables, max_files_per_trigger), totals,
                       f"{folder}/checkpoint", output_mode="update", trigger=trigger)
    return totals.read(spark)


def triggered_word_count(spark: SparkSession, tables: str, run_id: str | None = None,
                         max_files_per_trigger: int | None = None,
                         triggers: Iterable[str] = runner.TRIGGERS) -> DataFrame:
    """The running word count under each trigger (as fast as possible, every 2 seconds, once
    over all available input); each run has its own checkpoint and all give the same table.
    Returns the result of the last trigger run."""
    result = None
    for trigger in triggers:
        result = running_word_count(spark, tables, run_id, max_files_per_trigger, trigger)
    return result


def line_word_counts(lines: DataFrame, text_col: str = "body") -> DataFrame:
    """Row-wise (no aggregate, no explode): each line with its number of words. This shape is
    what continuous processing accepts."""
    return lines.select(text_col, F.size(words.split_words(text_col)).alias("words"))


def start_continuous(stream: DataFrame, checkpoint: str, sink: str = "memory",
                     query_name: str | None = None):
    """Start a row-wise query under the continuous trigger, checkpointing every second.
    Continuous processing takes projections and filters only, from sources such as ``rate``
    or Kafka, into sinks such as memory, console or Kafka; the caller stops the query. Each
    source partition holds a core for the life of the query, so size the source's partitions
    below the cores available."""
    writer = stream.writeStream.format(sink).outputMode("append")
    return runner.start(writer, checkpoint, "continuous 1 second", query_name)


def word_counts_memory_table(spark: SparkSession, tables: str, run_id: str | None = None,
                             max_files_per_trigger: int | None = None,
                             table_name: str = "word_counts") -> DataFrame:
    """Running word totals kept in a named in-memory table and read back with SQL.

    The memory sink keeps the table on the driver, so it suits results of modest size (the
    distinct words); larger results belong in ``running_word_count``'s snapshots.
    """
    folder = run_folder(spark, "word_counts_memory_table", run_id)
    writer = (_word_counts_stream(spark, tables, max_files_per_trigger)
              .writeStream.format("memory").outputMode("complete"))
    runner.run(writer, f"{folder}/checkpoint", query_name=table_name)
    return spark.sql(f"SELECT word, total FROM {table_name}")


def console_preview(spark: SparkSession, tables: str, run_id: str | None = None,
                    max_files_per_trigger: int | None = None, rows: int = 20) -> DataFrame:
    """Print the top running word totals after every batch, for people watching the job.

    Each batch shows the ``rows`` highest totals (ties by word) and records what it showed;
    the result is what the last batch showed: ``batch_id, rank, word, total``.
    """
    folder = run_folder(spark, "console_preview", run_id)
    shown = BatchTable(f"{folder}/shown")

    def show(batch: DataFrame, batch_id: int) -> None:
        top = words.top_words(batch, rows).persist()
        try:
            print(f"-------- batch {batch_id} --------")
            top.show(rows, truncate=False)
            shown.write(top, batch_id)
        finally:
            top.unpersist()

    runner.run_batches(_word_counts_stream(spark, tables, max_files_per_trigger), show,
                       f"{folder}/checkpoint", output_mode="complete")
    last = shown.last_batch(spark)
    return shown.read(spark).where(F.col("batch_id") == F.lit(last)) if last is not None \
        else shown.read(spark)


def per_batch_transform(spark: SparkSession, tables: str,
                        transform: Callable[[DataFrame], DataFrame] | None = None,
                        run_id: str | None = None, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Apply a caller's batch function to every micro-batch and keep what it returns, with the
    batch id. The default splits each batch's lines into words and counts them."""
    transform = transform or (lambda df: words.word_totals(df))
    folder = run_folder(spark, "per_batch_transform", run_id)
    out = BatchTable(f"{folder}/out")
    runner.run_batches(_stream(spark, tables, max_files_per_trigger),
                       lambda df, bid: out.write(df.transform(transform), bid),
                       f"{folder}/checkpoint")
    return out.read(spark)


def stateful_word_totals(spark: SparkSession, tables: str, run_id: str | None = None,
                         max_files_per_trigger: int | None = None,
                         seed: dict[str, int] | None = None) -> DataFrame:
    """For every word occurrence, the word's running total so far, starting from seeded totals
    (hello = 1, world = 1 by default). Order within a batch: arrival time, msg_id, position.

    Each batch starts from the totals that the batch before it left, and cuts a frequent word's occurrences into
    minutes of arrivals. So no task holds all of them.
    """
    seed = {"hello": 1, "world": 1} if seed is None else seed
    folder = run_folder(spark, "stateful_word_totals", run_id)
    out = BatchTable(f"{folder}/out")
    totals = RunningTotals(spark, f"{folder}/totals", StructField("word", StringType()), seed)

    def number(batch: DataFrame, batch_id: int) -> None:
        found = words.word_occurrences(batch, keep=["msg_id", "received_at"], position=True)
        found = ticks.with_tick(found, "received_at", 60, "minute")
        numbered = totals.number(found, "minute", ["received_at", "msg_id", "position"], batch_id)
        out.write(numbered.select("msg_id", "position", "word", "total"), batch_id)

    runner.run_batches(_stream(spark, tables, max_files_per_trigger), number, f"{folder}/checkpoint")
    return out.rows(spark)


# --------------------------------------------------------------------------------------------
# Event-time windows on the handset's clock.

def _event_words(spark: SparkSession, tables: str, max_files_per_trigger: int | None,
                 watermark: str | None) -> DataFrame:
    stream = _stream(spark, tables, max_files_per_trigger).where(F.col("sent_at").isNotNull())
    if watermark:
        stream = stream.withWatermark("sent_at", watermark)
    return words.word_occurrences(stream, keep=["sent_at"])


def _window_counts(occurrences: DataFrame, length: str, slide: str) -> DataFrame:
    counted = words.count_by(occurrences, F.window("sent_at", length, slide).alias("w"), "word")
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "word", "total")


def event_time_word_windows(spark: SparkSession, tables: str, run_id: str | None = None,
                            max_files_per_trigger: int | None = None, length: str = "10 minutes",
                            slide: str = "5 minutes") -> DataFrame:
    """Word totals per sliding event-time window, no watermark (late rows always count);
    each batch writes the windows that it changes to a table that holds the newest totals."""
    folder = run_folder(spark, "event_time_word_windows", run_id)
    totals = VersionedTable(f"{folder}/totals", ["window_start", "window_end", "word"])
    counted = _window_counts(_event_words(spark, tables, max_files_per_trigger, None), length, slide)
    runner.run_batches(counted, totals, f"{folder}/checkpoint", output_mode="update")
    return totals.read(spark)


def watermarked_word_windows(spark: SparkSession, tables: str, run_id: str | None = None,
                             max_files_per_trigger: int | None = None, length: str = "10 minutes",
                             slide: str = "5 minutes", watermark: str = "10 minutes") -> DataFrame:
    """Word totals per sliding event-time window with a watermark: each window is emitted once,
    when the watermark passes its end, and its state is then dropped; rows behind the
    watermark are dropped as late."""
    folder = run_folder(spark, "watermarked_word_windows", run_id)
    emitted = BatchTable(f"{folder}/emitted")
    counted = _window_counts(_event_words(spark, tables, max_files_per_trigger, watermark),
                             length, slide)
    runner.run_batches(counted, emitted, f"{folder}/checkpoint", output_mode="append")
    return emitted.rows(spark)


# --------------------------------------------------------------------------------------------
# The final results of the jobs above over the whole input, stated as SQL (DuckDB dialect,
# tables as views); the test suite compares each job with its statement.

_TICK_WORDS_SQL = """
  SELECT make_timestamp((epoch_us(received_at) // {step} + 1) * {step}) AS tick_end,
         unnest(CASE WHEN body = '' THEN ['']
                     WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(body, ' '), ' ') END) AS word
  FROM sms_lines"""

BLACKLIST_WORD_COUNT_SQL = f"""
SELECT tick_end, word, count(*) AS total FROM ({_TICK_WORDS_SQL.format(step=1_000_000)})
WHERE word NOT IN ('a', 'b', 'c') GROUP BY tick_end, word"""

DROPPED_WORD_TOTAL_SQL = f"""
WITH lines AS (
  SELECT make_timestamp((epoch_us(received_at) // 1000000 + 1) * 1000000) AS tick_end FROM sms_lines),
ticks AS (
  SELECT unnest(generate_series(min(tick_end), max(tick_end), INTERVAL 1 SECOND)) AS tick_end
  FROM lines),
dropped AS (
  SELECT tick_end, count(*) AS dropped FROM ({_TICK_WORDS_SQL.format(step=1_000_000)})
  WHERE word IN ('a', 'b', 'c') GROUP BY tick_end)
SELECT t.tick_end, coalesce(d.dropped, 0) AS dropped,
       sum(coalesce(d.dropped, 0)) OVER (ORDER BY t.tick_end)::BIGINT AS dropped_total
FROM ticks t LEFT JOIN dropped d USING (tick_end)"""

TICK_LINE_COUNT_SQL = """
SELECT make_timestamp((epoch_us(received_at) // 1000000 + 1) * 1000000) AS tick_end,
       body AS line, count(*) AS total
FROM sms_lines GROUP BY ALL"""

BATCH_SQL_WORD_TOTALS_SQL = f"""
SELECT tick_end, word, count(*) AS total FROM ({_TICK_WORDS_SQL.format(step=1_000_000)})
GROUP BY tick_end, word"""

TRAILING_WINDOW_WORD_TOTALS_SQL = f"""
SELECT tick_end + k * INTERVAL 10 SECOND AS window_end, word, count(*) AS total
FROM ({_TICK_WORDS_SQL.format(step=10_000_000)}), range(3) r(k)
GROUP BY ALL"""

HOURLY_WORD_STATE_SNAPSHOT_SQL = f"""
WITH counts AS (
  SELECT tick_end, word, count(*) AS n FROM ({_TICK_WORDS_SQL.format(step=3_600_000_000)})
  GROUP BY ALL),
last AS (
  SELECT max(make_timestamp((epoch_us(received_at) // 3600000000 + 1) * 3600000000)) AS t
  FROM sms_lines),
firsts AS (SELECT word, min(tick_end) AS first_tick FROM counts GROUP BY word),
dense AS (
  SELECT word, unnest(generate_series(first_tick, (SELECT t FROM last), INTERVAL 1 HOUR)) AS tick_end
  FROM firsts)
SELECT d.tick_end, d.word,
       sum(coalesce(c.n, 0)) OVER (PARTITION BY d.word ORDER BY d.tick_end)::BIGINT AS total
FROM dense d LEFT JOIN counts c USING (word, tick_end)"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS total FROM ({_TICK_WORDS_SQL.format(step=1_000_000)}) GROUP BY word"""

STATEFUL_WORD_TOTALS_SQL = """
WITH occ AS (
  SELECT msg_id, received_at,
         unnest(generate_series(1, len(words)))::INTEGER AS position, unnest(words) AS word
  FROM (SELECT msg_id, received_at,
               CASE WHEN body = '' THEN ['']
                    WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(body, ' '), ' ') END AS words
        FROM sms_lines))
SELECT msg_id, position, word,
       (CASE WHEN word IN ('hello', 'world') THEN 1 ELSE 0 END
        + row_number() OVER (PARTITION BY word ORDER BY received_at, msg_id, position)) AS total
FROM occ"""

_EVENT_WORDS_SQL = """
  SELECT sent_at,
         unnest(CASE WHEN body = '' THEN ['']
                     WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(body, ' '), ' ') END) AS word
  FROM sms_lines WHERE sent_at IS NOT NULL"""

EVENT_TIME_WORD_WINDOWS_SQL = f"""
SELECT make_timestamp((epoch_us(sent_at) // 300000000 - k) * 300000000) AS window_start,
       make_timestamp((epoch_us(sent_at) // 300000000 - k) * 300000000 + 600000000) AS window_end,
       word, count(*) AS total
FROM ({_EVENT_WORDS_SQL}), range(2) r(k)
GROUP BY ALL"""

# With all input in one batch nothing is late; the windows left open by the final watermark
# (maximum event time minus 10 minutes) are not emitted.
WATERMARKED_WORD_WINDOWS_ONE_BATCH_SQL = f"""
SELECT * FROM ({EVENT_TIME_WORD_WINDOWS_SQL})
WHERE window_end <= (SELECT max(sent_at) FROM sms_lines) - INTERVAL 10 MINUTE"""
