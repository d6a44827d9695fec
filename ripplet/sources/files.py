"""Readers for folders of text files: lines, whole files, delimited records, and file streams.

Lines are split at ``\\n`` only, so a carriage return or other control character inside a
line stays part of it. File names are reported relative to the folder that was read.

Line numbers are computed without moving a file into one task: every file split is read in
order within its task, so a line's number is its position in the split plus the number of
lines in the earlier splits of the same file (a small per-split table with a running sum).
"""

from __future__ import annotations

import re
import time
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _root_tail(root: str) -> str:
    return urlparse(root).path.rstrip("/") if "://" in root or root.startswith("file:") \
        else root.rstrip("/")


def relative_name(file_path_col, root: str):
    """The path of a file relative to ``root`` (a folder, plain path or URI)."""
    return F.regexp_extract(file_path_col, f"{re.escape(_root_tail(root))}/(.*)$", 1)


def read_lines(spark: SparkSession, root: str, prefix: str = "", line_numbers: bool = False
               ) -> DataFrame:
    """One row per line of every file under ``root`` (recursively): ``file_name, value`` and,
    when asked, the 1-based ``line_no``. ``prefix`` keeps only files whose relative name starts
    with it (for example ``people/json/``). Empty lines are kept."""
    path = f"{root.rstrip('/')}/{prefix}" if prefix else root
    lines = (spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
             .select(relative_name(F.col("_metadata.file_path"), root).alias("file_name"),
                     F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     "value"))
    if not line_numbers:
        return lines.drop("_path", "_block")
    rid = lines.withColumn("_rid", F.monotonically_increasing_id())
    splits = rid.groupBy("_path", "_block").agg(F.min("_rid").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (rid.join(splits, ["_path", "_block"])
            .select("file_name",
                    (F.col("_rid") - F.col("_first") + F.col("_before") + 1).cast("int").alias("line_no"),
                    "value"))


def read_whole_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """One row per file under ``root``: ``file_name`` (relative) and its whole ``content``."""
    path = f"{root.rstrip('/')}/{prefix}" if prefix else root
    return (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
            .select(relative_name(F.col("_metadata.file_path"), root).alias("file_name"),
                    F.col("value").alias("content")))


def stream_new_text_files(spark: SparkSession, folder: str, since_ms: int | None = None
                          ) -> DataFrame:
    """Lines (``value``) of text files that arrive in ``folder`` after the stream is defined.

    Files already present are skipped by their modification time: only files modified after
    ``since_ms`` (default: now) are read.
    """
    since_ms = int(time.time() * 1000) if since_ms is None else since_ms
    return (spark.readStream.text(folder, lineSep="\n")
            .where(F.unix_millis(F.col("_metadata.file_modification_time")) > F.lit(since_ms))
            .select("value"))


def stream_delimited(spark: SparkSession, folder: str, columns: list[str], sep: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delimited text files with no header, every column read as raw text.

    Quoting is off and empty fields stay empty strings, so each field is exactly as written;
    typing is left to the caller. Missing trailing fields are null, extra fields are ignored.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    reader = (spark.readStream.schema(schema).option("sep", sep).option("header", "false")
              .option("quote", "").option("escape", "").option("nullValue", "\u0000")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("mode", "PERMISSIVE"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int = 256 << 20) -> DataFrame:
    """A stream of the lines (``value``) of text files in ``folder``.

    A batch ends at about ``max_bytes_per_trigger``, so many small files make few batches. With
    ``max_files_per_trigger`` their number counts instead.
    """
    if max_files_per_trigger:
        reader = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.text(folder, lineSep="\n")
