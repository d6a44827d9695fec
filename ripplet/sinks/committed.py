"""A stream sink whose batches appear whole or not at all, on any file system that Arrow can reach.

Every task writes its rows to a file of its own and reports the file's name. Once all tasks of a batch are done, one small
file named after the batch lists theirs, and only listed files are read. So a task that fails half way leaves
nothing to be seen, and a batch that is replayed takes the place of its first attempt.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ripplet.session import local_path
from ripplet.streaming import runner

# Python processes that Spark starts for a sink may not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None  # none for a task without rows


class CommittedWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        files, root = FileSystem.from_uri(self.path)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        pending = f"{root}/rows/_{name}"  # readers skip names that start like this
        try:
            for batch in iterator:
                writer = writer or pq.ParquetWriter(pending, batch.schema, filesystem=files)
                writer.write_batch(batch)
        except BaseException:
            if writer:
                writer.close()
                files.delete_file(pending)
            raise
        if writer is None:
            return WrittenFile(None)
        writer.close()
        files.move(pending, f"{root}/rows/{name}")
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None], batchId: int) -> None:
        files, root = FileSystem.from_uri(self.path)
        names = [m.name for m in messages if m and m.name]
        with files.open_output_stream(f"{root}/commits/_{batchId}.json") as out:
            out.write(json.dumps({"batch_id": batchId, "files": names}).encode())
        files.move(f"{root}/commits/_{batchId}.json", f"{root}/commits/{batchId}.json")

    def abort(self, messages: list[WrittenFile | None], batchId: int) -> None:
        files, root = FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.name:
                files.delete_file(f"{root}/rows/{message.name}")


class CommittedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "committed_files"

    def streamWriter(self, schema: StructType, overwrite: bool) -> CommittedWriter:
        files, root = FileSystem.from_uri(self.options["path"])
        for folder in ("rows", "commits"):
            files.create_dir(f"{root}/{folder}")
        return CommittedWriter(self.options["path"])


def write_committed(stream: DataFrame, path: str, checkpoint: str, trigger: str = "available_now") -> StreamingQuery:
    """Append every row of ``stream`` to the folder ``path``, batch by batch."""
    stream.sparkSession.dataSource.register(CommittedFiles)
    writer = stream.writeStream.format("committed_files").option("path", local_path(path))
    return runner.run(writer, checkpoint, trigger)


def read_committed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all committed batches."""
    listed = spark.read.schema("batch_id bigint, files array<string>").json(f"{path}/commits").select(
        F.explode("files").alias("_file"))
    rows = spark.read.schema(schema).parquet(f"{path}/rows").select("*", F.col("_metadata.file_name").alias("_file"))
    return rows.join(listed, "_file", "left_semi").drop("_file")
