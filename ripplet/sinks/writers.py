"""Stream sinks: file folders in four formats, a per-partition external writer, and Kafka.

File sinks use Spark's own file sink, which records committed files in a metadata log next to
the data, so a restart neither loses nor duplicates files. Timestamps are written with
microseconds so a text format reads back exactly what was written.
"""

from __future__ import annotations

import datetime as dt
import json

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ripplet.streaming import runner

# Text formats keep full microsecond precision and the offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TEXT_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd"}


def format_options(fmt: str) -> dict:
    if fmt == "csv":
        return {**TEXT_OPTIONS, "header": "false", "nullValue": "", "emptyValue": '""',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if fmt == "json":
        return {**TEXT_OPTIONS, "ignoreNullFields": "false"}
    return {}


def stream_to_files(stream: DataFrame, fmt: str, path: str, checkpoint: str,
                    trigger: str = "available_now") -> StreamingQuery:
    """Append every row of ``stream`` to a folder of ``fmt`` files (parquet, orc, json, csv)."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", path)
    for key, value in format_options(fmt).items():
        writer = writer.option(key, value)
    return runner.run(writer, checkpoint, trigger)


def read_files(spark: SparkSession, fmt: str, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``stream_to_files`` back with the table's column types."""
    reader = spark.read.schema(schema).format(fmt)
    for key, value in format_options(fmt).items():
        reader = reader.option(key, value)
    return reader.load(path)


class JsonLinesPartitionWriter:
    """An external writer for ``writeStream.foreach``: one JSON-lines file per batch and
    partition, opened once and closed once per (partition, batch).

    Files are named by batch id and partition id and written whole, so a replayed batch
    rewrites the same files instead of adding rows twice. ``folder`` is a path or address on any shared
    file system that Arrow can reach.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.files, folder = FileSystem.from_uri(self.folder)
        self.files.create_dir(f"{folder}/batch_id={epoch_id}")
        self.final = f"{folder}/batch_id={epoch_id}/part-{partition_id:05d}.jsonl"
        self.handle = self.files.open_output_stream(f"{self.final}.inprogress", buffer_size=1 << 20)
        return True

    def process(self, row) -> None:
        self.handle.write((json.dumps(row.asDict(), default=_json_value) + "\n").encode())

    def close(self, error) -> None:
        self.handle.close()
        if error is None:
            self.files.move(f"{self.final}.inprogress", self.final)


def _json_value(v):
    if isinstance(v, dt.datetime):
        return v.astimezone().isoformat(timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def hand_to_writer(stream: DataFrame, writer, checkpoint: str,
                   trigger: str = "available_now") -> StreamingQuery:
    """Pass every row of every batch to ``writer`` (``open(partition_id, epoch_id)``,
    ``process(row)``, ``close(error)``), partition by partition."""
    return runner.run(stream.writeStream.foreach(writer), checkpoint, trigger)


def kafka_messages(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``key, value`` messages: the key column as text and a JSON object of ``fields``."""
    return df.select(F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def write_kafka(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                output_mode: str = "update", trigger: str = "available_now") -> StreamingQuery:
    """Publish ``key, value`` rows to a Kafka topic (needs the Kafka connector on the class path)."""
    writer = (messages.writeStream.format("kafka").outputMode(output_mode)
              .option("kafka.bootstrap.servers", servers).option("topic", topic))
    return runner.run(writer, checkpoint, trigger)


def json_field(value: Column, ddl: str, name: str) -> Column:
    return F.from_json(value, ddl)[name]
