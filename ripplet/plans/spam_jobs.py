"""Messages of ``sms_lines`` that hit a spam keyword of their province.

A message is spam when one of its words equals a keyword listed under its own province id, both
compared exactly. Rows with the same ``msg_id`` are copies of one message.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplet.functions.text import split_words
from ripplet.functions.time import MICROS_PER_SECOND, micros
from ripplet.session import run_folder
from ripplet.sinks.batch_table import BatchTable, VersionedTable
from ripplet.sources.tables import read_table, stream_table, table_schema
from ripplet.streaming import runner, state

LINES = "sms_lines"
KEYWORDS = "spam_keywords"


def with_spam_words(lines: DataFrame, keywords: DataFrame, as_of: str | None = None,
                    screened: str | None = None) -> DataFrame:
    """``lines`` with ``spam_words``: the distinct keywords of the line's province among its words.

    The keywords of a province travel as one array, so lines are neither split into rows nor
    shuffled by word. With ``as_of``, a time column of the lines, only keywords added by then count. ``screened``
    names a further column: whether the province is in the lookup at all.
    """
    since = keywords.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("province_id"), "name").agg(
        F.min("added_at").alias("added_at"))
    entry = F.when(F.col("name").isNotNull(), F.struct("name", "added_at"))
    listed = since.groupBy("province_id").agg(F.map_from_entries(F.collect_list(entry)).alias("_listed"))
    hits = F.array_intersect(split_words("body"), F.map_keys("_listed"))
    if as_of:
        hits = F.filter(hits, lambda word: F.element_at("_listed", word) <= F.col(as_of))
    known = [F.col("_listed").isNotNull().alias(screened)] if screened else []
    return lines.join(listed, "province_id", "left").select(
        *lines.columns, F.coalesce(hits, F.array().cast("array<string>")).alias("spam_words"), *known)


def spam_sender_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per sender: messages, spam messages, distinct keywords hit, and when the last spam came."""
    lines = read_table(spark, tables, LINES).where(F.col("sender").isNotNull())
    judged = (with_spam_words(lines, read_table(spark, tables, KEYWORDS))
              .select("msg_id", "sender", "received_at", "spam_words").dropDuplicates(["msg_id"]))
    # A message has one row for each keyword it hits, or a single row without one.
    hits = judged.select("sender", "received_at", F.posexplode_outer("spam_words").alias("turn", "word"))
    return hits.groupBy("sender").agg(
        F.count_if(F.coalesce("turn", F.lit(0)) == 0).alias("messages"),
        F.count_if(F.col("turn") == 0).alias("spam_messages"),
        F.count_distinct("word").alias("keywords"),
        F.max(F.when(F.col("turn") == 0, F.col("received_at"))).alias("last_spam_at"))


def spam_keyword_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Words of a province's spam that aren't on its keyword list yet: how often they stand in its spam and in its
    other messages, and ``lift``, how many times more frequent they are in spam (null if only spam has them)."""
    keywords = read_table(spark, tables, KEYWORDS)
    lines = read_table(spark, tables, LINES).join(
        keywords.where("name is not null").select(F.col("id").alias("province_id")), "province_id", "left_semi")
    judged = with_spam_words(lines.dropDuplicates(["msg_id"]), keywords)
    words = judged.select("province_id", (F.size("spam_words") > 0).alias("spam"), F.explode(split_words("body")).alias("word"))
    counts = words.groupBy("province_id", "word").agg(F.count_if("spam").alias("spam_count"),
                                                      F.count_if(~F.col("spam")).alias("other_count"))
    whole = counts.groupBy("province_id").agg(F.sum("spam_count").alias("_spam"), F.sum("other_count").alias("_other"))
    listed = keywords.select(F.col("id").alias("province_id"), F.col("name").alias("word"))
    lift = (F.col("spam_count") / F.col("_spam")) / F.nullif(F.col("other_count") / F.nullif("_other", F.lit(0)), F.lit(0.0))
    return counts.where("spam_count > 0").join(listed, ["province_id", "word"], "left_anti").join(
        whole, "province_id").select("province_id", "word", "spam_count", "other_count", lift.alias("lift"))


def sender_peak_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per sender, the most messages within any 60 minutes and when those began (the earliest, on a tie).

    A sender's messages are cut into hours of the clock, each with a copy of the next one, which a span that
    starts in it can reach. So a gateway with a tenth of all messages is spread over tasks.
    """
    hour = 3600 * MICROS_PER_SECOND
    times = (read_table(spark, tables, LINES).where(F.col("sender").isNotNull()).select("msg_id", "sender", "received_at")
             .dropDuplicates(["msg_id"]).groupBy("sender", micros("received_at").alias("at")).agg(F.count("*").alias("n")))
    rows = times.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("early")).withColumn(
        "hour", F.floor(F.col("at") / hour) - F.col("early"))
    span = Window.partitionBy("sender", "hour").orderBy("at").rangeBetween(0, hour - 1)
    spans = rows.withColumn("messages", F.sum("n").over(span)).where("early = 0")
    peak = F.max(F.struct("messages", (-F.col("at")).alias("before")))
    return spans.groupBy("sender").agg(peak.alias("peak")).select(
        "sender", F.col("peak.messages").alias("peak_messages"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_started_at"))


def spam_free_messages(spark: SparkSession, tables: str, run_id: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream's messages without repeats and without spam, all columns as received.

    Spam is set aside in the run folder's ``spam`` table, with the keywords it hit. The state holds
    the ids seen so far; outputs are written by batch id, so a restart neither loses nor repeats
    a message.
    """
    folder = run_folder(spark, "spam_free_messages", run_id)
    passed, spam = BatchTable(f"{folder}/passed"), BatchTable(f"{folder}/spam")
    keywords = read_table(spark, tables, KEYWORDS)
    stream = stream_table(spark, tables, LINES, max_files_per_trigger=max_files_per_trigger)

    def sort_out(batch: DataFrame, batch_id: int) -> None:
        judged = with_spam_words(batch, keywords).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            spam.write(judged.where(F.size("spam_words") > 0), batch_id)
            passed.write(judged.where(F.size("spam_words") == 0).drop("spam_words"), batch_id)
        finally:
            judged.unpersist()

    with state.rocksdb_state(spark):
        runner.run_batches(stream.dropDuplicates(["msg_id"]), sort_out, f"{folder}/checkpoint")
    return passed.rows(spark)


class SpamFilter:
    """The filter as a service: it watches a folder in which every day's messages arrive, and counts what it does.

    The files of a day arrive together, as one subfolder that is moved into place, and make one batch. Copies of a
    message are equal in all columns, so they lie in the same day. ``metrics`` can be read while the filter runs. The
    counts are gathered in the pass that writes the judged messages, and are kept by batch, so a batch that
    is replayed replaces its counts.
    """

    def __init__(self, spark: SparkSession, arrivals: str, schema: StructType, keywords: DataFrame,
                 run_id: str | None = None):
        folder = run_folder(spark, "spam_filter", run_id)
        self.spark, self.keywords = spark, keywords
        self.judged = BatchTable(f"{folder}/judged")
        self.counts = BatchTable(f"{folder}/counts", StructType.fromDDL(
            "day date, lines bigint, copies bigint, spam bigint, passed bigint, unscreened bigint"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(arrivals)
        self.query = runner.start(stream.writeStream.foreachBatch(self._sort_out), f"{folder}/checkpoint", "default")

    def _sort_out(self, batch: DataFrame, batch_id: int) -> None:
        row = F.struct(*[c for c in batch.columns if c != "msg_id"])
        messages = batch.groupBy("msg_id").agg(F.any_value(row).alias("row"), F.count("*").alias("rows")).select(
            "msg_id", "row.*", "rows")
        spam, seen = F.size("spam_words") > 0, Observation()
        self.judged.write(with_spam_words(messages, self.keywords, screened="screened").observe(
            seen, F.min(F.to_date("received_at")).alias("day"), F.max(F.to_date("received_at")).alias("last_day"),
            F.sum("rows").alias("lines"), F.sum(F.col("rows") - 1).alias("copies"), F.count_if(spam).alias("spam"),
            F.count_if(~spam).alias("passed"), F.count_if(~spam & ~F.col("screened")).alias("unscreened")), batch_id)
        counts = seen.get
        if counts["day"] != counts["last_day"]:
            raise ValueError(f"messages of {counts['day']} and {counts['last_day']} arrived together")
        if counts["day"]:
            self.counts.write(self.spark.createDataFrame(
                [tuple(counts[c] for c in self.counts.schema.names)], self.counts.schema), batch_id)

    def catch_up(self) -> None:
        """Wait until all messages that have arrived are sorted out."""
        self.query.processAllAvailable()

    def metrics(self) -> DataFrame:
        """Per day so far: all rows, repeated copies, spam, passed messages, and those of them whose
        province has no keyword list."""
        return self.counts.rows(self.spark)

    def stop(self) -> None:
        self.query.stop()


BLOCK_AT = 3  # spam messages


def spam_sender_blocking(spark: SparkSession, tables: str, run_id: str | None = None,
                         max_files_per_trigger: int | None = None, block_at: int = BLOCK_AT) -> DataFrame:
    """Blocks senders at their third spam message and holds back what they send afterwards. Returns per blocked
    sender when and by which message they were blocked, and how many messages came after it.

    A keyword counts from the time it was added. Per sender, the state keeps the first ``block_at`` spam messages
    by time of arrival, so a restart goes on from there. Messages held back are set aside in the run
    folder's ``held`` table, the others go to ``passed``. Should an earlier batch have passed a message before older
    spam turned up, the message counts as held back all the same: so the cut into batches changes nothing.
    """
    folder = run_folder(spark, "spam_sender_blocking", run_id)
    schema = table_schema(spark, tables, LINES)
    passed, held = BatchTable(f"{folder}/passed", schema), BatchTable(f"{folder}/held", schema)
    first_spam = VersionedTable(f"{folder}/first_spam", ["sender", "place"], schema=StructType.fromDDL(
        "sender string, place int, received_at timestamp, msg_id bigint"))
    keywords = read_table(spark, tables, KEYWORDS)
    place = F.row_number().over(Window.partitionBy("sender").orderBy("received_at", "msg_id"))

    def blocks() -> DataFrame:
        return first_spam.read(spark).where(F.col("place") == block_at).select(
            "sender", F.col("received_at").alias("blocked_at"), F.col("msg_id").alias("blocking_msg_id"))

    after_block = F.struct("received_at", "msg_id") > F.struct("blocked_at", "blocking_msg_id")

    def screen(batch: DataFrame, batch_id: int) -> None:
        judged = with_spam_words(batch, keywords, as_of="received_at").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            spam = judged.where((F.size("spam_words") > 0) & F.col("sender").isNotNull())
            known = first_spam.read(spark, before=batch_id).join(spam.select("sender"), "sender", "left_semi")
            # The limit on the place also applies before the shuffle, so a busy sender's spam isn't gathered.
            first_spam.write(spam.select("sender", "received_at", "msg_id").unionByName(known.drop("place"))
                             .withColumn("place", place).where(F.col("place") <= block_at)
                             .select(*first_spam.schema.names), batch_id)
            sorted_out = judged.join(blocks(), "sender", "left").withColumn("_held", F.coalesce(after_block, F.lit(False)))
            held.write(sorted_out.where("_held").select(*schema.names), batch_id)
            passed.write(sorted_out.where("not _held").select(*schema.names), batch_id)
        finally:
            judged.unpersist()

    stream = stream_table(spark, tables, LINES, max_files_per_trigger=max_files_per_trigger)
    with state.rocksdb_state(spark):
        runner.run_batches(stream.dropDuplicates(["msg_id"]), screen, f"{folder}/checkpoint")
    sent = held.rows(spark).unionByName(passed.rows(spark)).select("sender", "received_at", "msg_id")
    late = sent.join(blocks(), "sender").where(after_block).groupBy("sender").agg(F.count("*").alias("held_back"))
    return blocks().join(late, "sender", "left").select(
        "sender", "blocked_at", "blocking_msg_id", F.coalesce("held_back", F.lit(0)).alias("held_back"))


# The results of the jobs above over whole tables, as SQL (DuckDB).
_JUDGED_SQL = """
WITH messages AS (SELECT DISTINCT ON (msg_id) * FROM sms_lines),
words AS (
  SELECT msg_id, province_id, unnest(CASE WHEN body = '' THEN ['']
                                          WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                                          ELSE string_split(rtrim(body, ' '), ' ') END) AS word
  FROM messages),
hits AS (
  SELECT DISTINCT w.msg_id, w.word FROM words w JOIN spam_keywords k
  ON k.id = w.province_id AND k.name = w.word)"""

SPAM_SENDER_REPORT_SQL = f"""{_JUDGED_SQL}
SELECT m.sender, count(DISTINCT m.msg_id) AS messages, count(DISTINCT h.msg_id) AS spam_messages,
       count(DISTINCT h.word) AS keywords,
       max(m.received_at) FILTER (WHERE h.msg_id IS NOT NULL) AS last_spam_at
FROM messages m LEFT JOIN hits h USING (msg_id) WHERE m.sender IS NOT NULL GROUP BY m.sender"""

SPAM_FREE_MESSAGES_SQL = f"""{_JUDGED_SQL}
SELECT msg_id, received_at, sent_at, sender, province_id, body
FROM messages WHERE msg_id NOT IN (SELECT msg_id FROM hits)"""

SPAM_KEYWORD_SUGGESTIONS_SQL = f"""{_JUDGED_SQL},
counts AS (
  SELECT province_id, word, count(*) FILTER (WHERE msg_id IN (SELECT msg_id FROM hits)) AS spam_count,
         count(*) - spam_count AS other_count
  FROM words GROUP BY province_id, word),
whole AS (SELECT province_id, sum(spam_count) AS s, sum(other_count) AS o FROM counts GROUP BY province_id)
SELECT province_id, word, spam_count, other_count,
       CASE WHEN other_count > 0 THEN (spam_count / s) / (other_count / o) END AS lift
FROM counts JOIN whole USING (province_id)
WHERE spam_count > 0 AND NOT EXISTS (SELECT 1 FROM spam_keywords k WHERE k.id = province_id AND k.name = word)"""

SENDER_PEAK_HOUR_SQL = """
WITH spans AS (
  SELECT sender, received_at, count(*) OVER (
           PARTITION BY sender ORDER BY received_at
           RANGE BETWEEN CURRENT ROW AND INTERVAL 3599999999 MICROSECONDS FOLLOWING) AS messages
  FROM (SELECT DISTINCT msg_id, sender, received_at FROM sms_lines) WHERE sender IS NOT NULL)
SELECT DISTINCT ON (sender) sender, messages AS peak_messages, received_at AS peak_started_at
FROM spans ORDER BY sender, messages DESC, received_at"""

SPAM_FILTER_METRICS_SQL = f"""{_JUDGED_SQL},
judged AS (
  SELECT received_at::DATE AS day, msg_id IN (SELECT msg_id FROM hits) AS spam,
         coalesce(province_id IN (SELECT id FROM spam_keywords), false) AS screened
  FROM messages)
SELECT day, any_value(l.lines) AS lines, any_value(l.lines) - count(*) AS copies, count(*) FILTER (WHERE spam) AS spam,
       count(*) FILTER (WHERE NOT spam) AS passed, count(*) FILTER (WHERE NOT spam AND NOT screened) AS unscreened
FROM judged JOIN (SELECT received_at::DATE AS day, count(*) AS lines FROM sms_lines GROUP BY ALL) l USING (day)
GROUP BY day"""

SPAM_SENDER_BLOCKING_SQL = f"""{_JUDGED_SQL},
spam AS (
  SELECT m.sender, m.received_at, m.msg_id, row_number() OVER (PARTITION BY m.sender ORDER BY m.received_at, m.msg_id) AS place
  FROM messages m WHERE m.sender IS NOT NULL AND EXISTS (
    SELECT 1 FROM words w JOIN spam_keywords k ON k.id = w.province_id AND k.name = w.word
    WHERE w.msg_id = m.msg_id AND k.added_at <= m.received_at))
SELECT s.sender, s.received_at AS blocked_at, s.msg_id AS blocking_msg_id, count(m.msg_id) AS held_back
FROM spam s LEFT JOIN messages m ON m.sender = s.sender AND (m.received_at, m.msg_id) > (s.received_at, s.msg_id)
WHERE s.place = 3 GROUP BY ALL"""
