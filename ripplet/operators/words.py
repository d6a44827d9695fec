"""Word and line counting over text rows, with an optional blacklist.

Each function works on a static or a streaming DataFrame alike. Counting groups on the word,
and Spark aggregates partially before the shuffle, so a hot word (say ``the``) costs one
partial row per task rather than one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplet.functions.text import split_words

# The words the word count drops, exactly as written (case-sensitive).
DEFAULT_BLACKLIST = ("a", "b", "c")


def blacklist_table(spark: SparkSession, words: Iterable[str] = DEFAULT_BLACKLIST) -> DataFrame:
    """The blacklist as a small one-column table ``word``, built from literal words."""
    return spark.createDataFrame([(w,) for w in dict.fromkeys(words)], "word string")


def word_occurrences(lines: DataFrame, text_col: str = "body", keep: Iterable[str] = (),
                     sep: str = " ", position: bool = False) -> DataFrame:
    """One row per word occurrence: ``keep`` columns plus ``word`` (and 1-based ``position``)."""
    keep = list(keep)
    words = split_words(text_col, sep)
    if position:
        return lines.select(*keep, F.posexplode(words).alias("position", "word")).withColumn(
            "position", (F.col("position") + 1).cast("int"))
    return lines.select(*keep, F.explode(words).alias("word"))


def word_one_pairs(lines: DataFrame, text_col: str = "body") -> DataFrame:
    """``(word, 1)`` for every word occurrence, ready to be summed by key."""
    return word_occurrences(lines, text_col).select("word", F.lit(1).alias("one"))


def count_by(df: DataFrame, *keys: str | Column, name: str = "total") -> DataFrame:
    """Rows per distinct key combination; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def word_totals(lines: DataFrame, text_col: str = "body") -> DataFrame:
    """``(word, total)``: occurrences of every word over all rows."""
    return count_by(word_occurrences(lines, text_col), "word")


def drop_blacklisted(words: DataFrame, blacklist: DataFrame, word_col: str = "word") -> DataFrame:
    """Words not on the blacklist. The blacklist is a literal list, so it is broadcast and the
    anti join runs map-side before any shuffle."""
    bl = blacklist.select(F.col("word").alias(word_col))
    return words.join(F.broadcast(bl), word_col, "left_anti")


def only_blacklisted(words: DataFrame, blacklist: DataFrame, word_col: str = "word") -> DataFrame:
    """Word occurrences that are on the blacklist (a broadcast semi join)."""
    bl = blacklist.select(F.col("word").alias(word_col))
    return words.join(F.broadcast(bl), word_col, "left_semi")


def kept_word_totals(lines: DataFrame, blacklist: DataFrame, text_col: str = "body") -> DataFrame:
    """``(word, total)`` over all rows, without blacklisted words."""
    return count_by(drop_blacklisted(word_occurrences(lines, text_col), blacklist), "word")


def blacklist_occurrences(lines: DataFrame, blacklist: DataFrame, text_col: str = "body") -> DataFrame:
    """``(word, occurrences)`` for every blacklist word, 0 for words that never occur."""
    hits = count_by(only_blacklisted(word_occurrences(lines, text_col), blacklist), "word",
                    name="occurrences")
    return (blacklist.join(hits, "word", "left")
            .select("word", F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences")))


def line_totals(lines: DataFrame, text_col: str = "body") -> DataFrame:
    """``(line, total)``: how often each exact line occurs."""
    return count_by(lines.select(F.col(text_col).alias("line")), "line")


def top_words(totals: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` word totals by total descending then word ascending, ranked 1..n.

    The limit is a distributed top-k (each task keeps its best ``n``), so only ``n`` rows per
    task reach the final ranking.
    """
    from pyspark.sql import Window

    order = [F.col("total").desc(), F.col("word").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "total")


def total_length(lines: DataFrame, text_col: str = "body") -> DataFrame:
    """``total_chars``: summed length in code points; null when there are no rows."""
    return lines.agg(F.sum(F.length(text_col)).cast("bigint").alias("total_chars"))


def containing(lines: DataFrame, needle: str, text_col: str = "body") -> DataFrame:
    """Rows whose text contains ``needle`` literally (case-sensitive)."""
    return lines.where(F.col(text_col).contains(needle))
