"""Jobs that read streams from sources other than tables: text files arriving in a folder,
a custom replayable line feed, and message topics."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import LongType, StructField, StructType

from ripplet.session import run_folder
from ripplet.sinks.batch_table import BatchTable
from ripplet.sources import feed, files, messages
from ripplet.streaming import runner


def new_file_lines(spark: SparkSession, folder: str, since_ms: int, run_id: str | None = None,
                   trigger: str = "available_now") -> DataFrame:
    """Lines of the text files that arrive in ``folder`` after ``since_ms`` (files already there
    when the stream started are skipped)."""
    out_folder = run_folder(spark, "text_file_stream", run_id)
    out = BatchTable(f"{out_folder}/out")
    runner.run_batches(files.stream_new_text_files(spark, folder, since_ms), out,
                       f"{out_folder}/checkpoint", trigger=trigger)
    return out.rows(spark)


class ArrivingLines:
    """A running stream of the lines of text files that arrive in ``folder`` after it was first started.

    Files that are there at the first start are skipped. A run that is started again with its ``run_id``
    goes on where it stopped, with the files that came in the meantime.
    """

    def __init__(self, spark: SparkSession, folder: str, run_id: str | None = None):
        self.spark, run = spark, run_folder(spark, "text_file_stream", run_id)
        started = BatchTable(f"{run}/started", StructType([StructField("since_ms", LongType())]))
        since_ms = started.rows(spark).agg(F.min("since_ms")).first()[0]
        if since_ms is None:
            since_ms = int(time.time() * 1000)
            started.write(spark.range(1).select(F.lit(since_ms).cast("long").alias("since_ms")), 0)
        stream = files.stream_new_text_files(spark, folder, since_ms)
        self.out = BatchTable(f"{run}/out", stream.schema)
        self.query = runner.start(stream.writeStream.foreachBatch(self.out), f"{run}/checkpoint", "default")

    def stop(self) -> DataFrame:
        """Read what has arrived so far, end the stream and return all lines."""
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()
        return self.out.rows(self.spark)


def feed_lines(spark: SparkSession, feed_path: str, run_id: str | None = None,
               rows_per_partition: int = 100_000, max_restarts: int = 3,
               source: type[DataSource] = feed.LineFeedSource) -> DataFrame:
    """Read a line feed (see ``ripplet.sources.feed``) to its end into an idempotent table. ``source``
    may be another data source with the same options and columns.

    When the feed fails, the query is started again from its checkpoint, up to
    ``max_restarts`` times; the offsets committed with the checkpoint make the restart resume
    exactly where the failed batch began.
    """
    spark.dataSource.register(source)
    folder = run_folder(spark, "custom_source_stream", run_id)
    out = BatchTable(f"{folder}/out")
    options = {"path": feed_path, "rows_per_partition": str(rows_per_partition)}
    attempts = 0
    while True:
        stream = spark.readStream.format(source.name()).options(**options).load()
        try:
            runner.run_batches(stream, out, f"{folder}/checkpoint", trigger="default")
            break
        except Exception:
            attempts += 1
            if attempts > max_restarts:
                raise
    return out.rows(spark)


def decoded_messages(spark: SparkSession, topic_stream: DataFrame, run_id: str | None = None
                     ) -> DataFrame:
    """Decode every message of a Kafka-shaped stream to ``key, value`` strings."""
    folder = run_folder(spark, "kafka_message_decode", run_id)
    out = BatchTable(f"{folder}/out")
    runner.run_batches(messages.decode_messages(topic_stream), out, f"{folder}/checkpoint")
    return out.rows(spark)
