"""Batch jobs over the ``sms_lines`` table: word and line counts, filters and previews.

Each job takes the session and the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplet.functions.time import time_parts
from ripplet.operators import udx, words
from ripplet.sources.tables import read_table

LINES = "sms_lines"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LINES)


def blacklisted_word_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every word over all bodies, blacklisted words (a, b, c) left out."""
    lines = _lines(spark, tables).select("body")
    return words.kept_word_totals(lines, words.blacklist_table(spark))


def word_one_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """``(word, 1)`` for every word occurrence of every body."""
    return words.word_one_pairs(_lines(spark, tables).select("body"))


def word_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every word over all bodies, no blacklist."""
    return words.word_totals(_lines(spark, tables).select("body"))


def sorted_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word totals ordered by word in code point order (a range-partitioned global sort)."""
    return word_totals(spark, tables).orderBy("word")


def preview_word_counts(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first ``n`` word totals by total descending then word, ranked from 1."""
    return words.top_words(word_totals(spark, tables), n)


def whole_line_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How often each exact body occurs."""
    return words.line_totals(_lines(spark, tables).select("body"))


def sum_line_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Total body length in code points."""
    return words.total_length(_lines(spark, tables).select("body"))


def lines_containing(spark: SparkSession, tables: str, needle: str = "a") -> DataFrame:
    """Every row whose body contains ``needle``, all columns kept."""
    return words.containing(_lines(spark, tables), needle)


def line_substring_counts(spark: SparkSession, tables: str, needles: tuple[str, ...] = ("a", "b")
                          ) -> DataFrame:
    """Rows whose body contains each needle, counted from one shared scan.

    The cache holds a yes or no per body and needle, not the bodies; each count is a separate action
    over it, and the cache is released once the counts are in.
    """
    found = _lines(spark, tables).select(*[F.col("body").contains(n).alias(f"has_{i}")
                                           for i, n in enumerate(needles)]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = [found.where(f"has_{i}").count() for i in range(len(needles))]
    finally:
        found.unpersist()
    names = [f"lines_with_{n}" for n in needles]
    return spark.createDataFrame([tuple(counts)], ", ".join(f"{c} bigint" for c in names))


def blacklist_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each literal blacklist word (0 when absent), one row per word."""
    return words.blacklist_occurrences(_lines(spark, tables).select("body"),
                                       words.blacklist_table(spark))


def user_filtered_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``msg_id, body`` of rows that a vectorized user predicate (contains ``a``) accepts."""
    lines = _lines(spark, tables).select("msg_id", "body")
    return udx.filter_rows(lines, udx.contains_letter("a"), "body")


def user_split_words(spark: SparkSession, tables: str) -> DataFrame:
    """``msg_id, word`` for every word, produced by a user function that returns the words of a
    body (several rows per input row), applied batch by batch over Arrow."""
    return udx.flat_map_rows(_lines(spark, tables), udx.java_split, "msg_id", "body", "word")


def user_split_words_sql(spark: SparkSession, tables: str) -> DataFrame:
    """The same through the ``split_words`` table function in a SQL lateral join."""
    return udx.split_words_lateral(spark, _lines(spark, tables))


def daily_traffic_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Lines received in each minute of the day (UTC) over all days, and the minute's busiest second;
    one row for each of the 1,440 minutes."""
    seconds = read_table(spark, tables, LINES).groupBy(*time_parts("received_at")).count()
    # The smallest second wins a tie.
    busiest = F.max(F.struct("count", (-F.col("second")).alias("second")))
    found = seconds.groupBy("hour", "minute").agg(F.sum("count").alias("lines"), busiest.alias("busiest"))
    minutes = spark.range(1440).select(F.floor(F.col("id") / 60).cast("int").alias("hour"),
                                       (F.col("id") % 60).cast("int").alias("minute"))
    return minutes.join(found, ["hour", "minute"], "left").select(
        "hour", "minute", F.coalesce("lines", F.lit(0)).alias("lines"),
        (-F.col("busiest.second")).alias("busiest_second"),
        F.coalesce("busiest.count", F.lit(0)).alias("busiest_lines"))


# What the jobs above return, stated as SQL (DuckDB dialect, tables registered as views under
# their names); the test suite compares each job with its statement.
_WORDS_SQL = """
  SELECT unnest(CASE WHEN body = '' THEN ['']
                     WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(body, ' '), ' ') END) AS word
  FROM sms_lines"""

BLACKLISTED_WORD_TOTALS_SQL = f"""
SELECT word, count(*) AS total FROM ({_WORDS_SQL}) w
WHERE word NOT IN ('a', 'b', 'c') GROUP BY word"""

WORD_ONE_PAIRS_SQL = f"SELECT word, 1::INTEGER AS one FROM ({_WORDS_SQL}) w"

SORTED_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS total FROM ({_WORDS_SQL}) w GROUP BY word ORDER BY word"""

PREVIEW_WORD_COUNTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total DESC, word))::INTEGER AS rank, word, total
FROM (SELECT word, count(*) AS total FROM ({_WORDS_SQL}) w GROUP BY word)
ORDER BY total DESC, word LIMIT 20"""

WHOLE_LINE_COUNTS_SQL = "SELECT body AS line, count(*) AS total FROM sms_lines GROUP BY body"

SUM_LINE_LENGTHS_SQL = "SELECT sum(length(body))::BIGINT AS total_chars FROM sms_lines"

LINE_SUBSTRING_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE contains(body, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(body, 'b')) AS lines_with_b
FROM sms_lines"""

LINES_CONTAINING_A_SQL = "SELECT * FROM sms_lines WHERE contains(body, 'a')"

BLACKLIST_OCCURRENCES_SQL = f"""
SELECT b.word, count(w.word) AS occurrences
FROM (VALUES ('a'), ('b'), ('c')) b(word) LEFT JOIN ({_WORDS_SQL}) w ON w.word = b.word
GROUP BY b.word"""

USER_FILTERED_LINES_SQL = "SELECT msg_id, body FROM sms_lines WHERE contains(body, 'a')"

USER_SPLIT_WORDS_SQL = f"""
SELECT msg_id, unnest(CASE WHEN body = '' THEN ['']
                           WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(body, ' '), ' ') END) AS word
FROM sms_lines"""

DAILY_TRAFFIC_PROFILE_SQL = """
WITH seconds AS (
  SELECT epoch_us(received_at) // 1000000 % 86400 AS s, count(*) AS n FROM sms_lines GROUP BY ALL)
SELECT (m // 60)::INT AS hour, (m % 60)::INT AS minute, coalesce(sum(n), 0)::BIGINT AS lines,
       (arg_max(s % 60, n * 60 - s % 60))::INT AS busiest_second, coalesce(max(n), 0) AS busiest_lines
FROM range(1440) t(m) LEFT JOIN seconds ON s // 60 = m GROUP BY m"""
