"""A replayable feed of text lines as a custom streaming source.

The feed is a folder of Parquet files holding ``offset bigint, value string``, one row per
line, offsets 0, 1, 2, ... with no gaps. ``LineFeedSource`` (format ``line_feed``) is a Python
data source whose stream reader

- reports the next unread offset as the latest offset,
- splits each micro-batch's offset range into partitions of ``rows_per_partition`` lines,
  read in parallel by the executors with Arrow (only the files and row groups that can hold
  the range are scanned),
- is given its offsets by Spark, which commits them with the checkpoint.

A failed batch is planned again from the checkpoint with the same offset range, so after a
restart every offset is read exactly once into an idempotent sink.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# The reader also runs in the planner's own Python process, which may not have this package
# on its path, so the classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


BATCH_ROWS = 10_000  # lines that a reader holds at a time


@dataclass
class OffsetRange(InputPartition):
    start: int
    end: int


def _feed_size(path: str) -> int:
    import pyarrow.dataset as ds

    return ds.dataset(path, format="parquet").count_rows()


class LineFeedReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.rows_per_partition = int(options.get("rows_per_partition", "100000"))

    def initialOffset(self) -> dict:
        return {"offset": 0}

    def latestOffset(self) -> dict:
        return {"offset": _feed_size(self.path)}

    def partitions(self, start: dict, end: dict):
        lo, hi = int(start["offset"]), int(end["offset"])
        step = self.rows_per_partition
        return [OffsetRange(s, min(s + step, hi)) for s in range(lo, hi, step)]

    def read(self, partition: OffsetRange):
        import pyarrow as pa
        import pyarrow.dataset as ds
        import pyarrow.parquet as pq

        feed = ds.dataset(self.path, format="parquet")
        cond = (ds.field("offset") >= partition.start) & (ds.field("offset") < partition.end)
        for part in feed.get_fragments():
            groups = [group.id for group in part.subset(cond).row_groups]
            if not groups:
                continue
            # Row groups grow with the feed, and a scan of the dataset would hold several whole ones.
            with feed.filesystem.open_input_file(part.path) as source:
                file = pq.ParquetFile(source, buffer_size=1 << 20, pre_buffer=False)
                for batch in file.iter_batches(BATCH_ROWS, groups, ["offset", "value"], use_threads=False):
                    yield from pa.Table.from_batches([batch]).filter(cond).select(["offset", "value"]).to_batches()

    def commit(self, end: dict) -> None:
        """Nothing to release: the feed keeps its lines."""


class LineFeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "line_feed"

    def schema(self) -> str:
        return "offset bigint, value string"

    def streamReader(self, schema) -> LineFeedReader:
        return LineFeedReader(self.options)
