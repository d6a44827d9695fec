"""The sink with commits: batches appear whole, once, or not at all."""

import os

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ripplet.plans import device_jobs
from ripplet.session import local_path, run_folder
from ripplet.sinks.committed import CommittedFiles, read_committed, write_committed
from ripplet.sources.tables import stream_table
from tests.compare import assert_same, duck, rows_of, sql_rows
from tests.streams import add_batch, new_tables_folder

SCHEMA = StructType().add("n", LongType())


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_readings_come_back(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(rows_of(device_jobs.device_committed_batches(spark, tables)),
                sql_rows(duck(tables), device_jobs.DEVICE_ROWS_SQL))


def test_failed_batch_leaves_nothing_and_comes_back_once(spark):
    tables, out = new_tables_folder(spark), run_folder(spark, "test_committed")
    add_batch(spark, tables, "numbers", [(i,) for i in range(20)], "n bigint")
    add_batch(spark, tables, "numbers", [(i,) for i in range(20, 40)], "n bigint")

    def write(failing):
        stream = stream_table(spark, tables, "numbers", max_files_per_trigger=1).repartition(4, "n")
        broken = F.when(F.col("n") == failing, F.raise_error(F.lit("made to fail"))).otherwise(F.col("n"))
        write_committed(stream.select(broken.cast("bigint").alias("n")), f"{out}/rows_here", f"{out}/checkpoint")

    with pytest.raises(StreamingQueryException):
        write(failing=25)
    assert_same(rows_of(read_committed(spark, f"{out}/rows_here", SCHEMA)), [(i,) for i in range(20)])
    write(failing=None)
    assert_same(rows_of(read_committed(spark, f"{out}/rows_here", SCHEMA)), [(i,) for i in range(40)])


def test_replayed_batch_replaces_its_first_attempt(spark):
    out = local_path(run_folder(spark, "test_committed"))
    writer = CommittedFiles({"path": out}).streamWriter(SCHEMA, False)
    for attempt in (1, 2):
        done = writer.write(iter([pa.record_batch({"n": [attempt, 5]})]))
        writer.commit([done, writer.write(iter([])), None], 0)
    assert_same(rows_of(read_committed(spark, out, SCHEMA)), [(2,), (5,)])
    writer.abort([writer.write(iter([pa.record_batch({"n": [7]})])), None], 1)
    assert len(os.listdir(f"{out}/rows")) == 2
