"""Per-batch tables (append, snapshot and update views) and the scratch-folder rules."""

import os

from ripplet.session import checkpoint_root, local_path, run_folder
from ripplet.sinks.batch_table import BatchTable, VersionedTable
from tests.compare import assert_same, rows_of

SCHEMA = "key string, n long"


def test_replayed_batch_overwrites_its_own_rows(spark):
    table = BatchTable(run_folder(spark, "test_batch_table"))
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    table.write(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    table.write(spark.createDataFrame([("a", 2)], SCHEMA), 1)  # the same batch again
    assert_same(rows_of(table.rows(spark)), [("a", 1), ("b", 1), ("a", 2)])
    assert_same(rows_of(table.latest_per_key(spark, ["key"])), [("a", 2), ("b", 1)])
    assert table.last_batch(spark) == 1


def test_update_view_keeps_null_keys_as_a_group(spark):
    table = BatchTable(run_folder(spark, "test_update_nulls"))
    table.write(spark.createDataFrame([(None, 1)], SCHEMA), 0)
    table.write(spark.createDataFrame([(None, 3)], SCHEMA), 2)
    assert rows_of(table.latest_per_key(spark, ["key"])) == [(None, 3)]


def test_table_without_keys_is_replaced_whole(spark):
    table = VersionedTable(run_folder(spark, "test_snapshots"))
    table.write(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    table.write(spark.createDataFrame([("a", 2), ("b", 1)], SCHEMA), 1)
    assert_same(rows_of(table.read(spark)), [("a", 2), ("b", 1)])
    table.write(spark.createDataFrame([], SCHEMA), 2)
    assert rows_of(table.read(spark)) == []


def test_versioned_table_stays_small_and_whole(spark):
    path = run_folder(spark, "test_versions")
    table, want = VersionedTable(path, ["key"], compact_every=3), {}
    for batch in range(20):
        changes = {f"k{batch % 7}": batch, f"n{batch}": batch, None: batch}
        rows = spark.createDataFrame(list(changes.items()), SCHEMA)
        reader = table.read(spark) if batch else None
        table.write(rows, batch)
        if reader is not None:  # a reader that came before the batch sees none of it
            assert_same(rows_of(reader), list(want.items()))
        want |= changes
        if batch % 4 == 0:  # the batch is run again after a restart, or by the same process
            table = VersionedTable(path, ["key"], compact_every=3) if batch % 8 else table
            table.write(rows, batch)
        assert_same(rows_of(table.read(spark)), list(want.items()))
    stored = [name for _, _, names in os.walk(local_path(path)) for name in names if name.endswith(".parquet")]
    assert spark.read.parquet(*[f"{path}/whole_{slot}" for slot in range(3)]).count() <= 3 * len(want)
    folders = {os.path.basename(f) for f, _, _ in os.walk(local_path(path)) if "batch_id=" in f and "changes" in f}
    assert len(folders) <= 9 and stored


def test_outputs_of_a_finished_run_read_back_in_a_new_table_object(spark):
    path = run_folder(spark, "test_reopen")
    BatchTable(path).write(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    assert rows_of(BatchTable(path).rows(spark)) == [("a", 1)]


def test_run_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, again = run_folder(spark, "job", "r1"), run_folder(spark, "job", "r1")
    assert first == again and first.startswith(root)
    assert run_folder(spark, "job") != run_folder(spark, "job")


def test_a_stream_with_no_input_reads_back_empty(spark):
    from ripplet.plans import device_jobs
    folder = local_path(run_folder(spark, "test_empty_tables"))
    empty = os.path.join(folder, "device_readings.parquet")
    (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "device_readings.parquet"))
     .limit(0).write.parquet(empty))
    assert device_jobs.device_signal_filter(spark, folder).count() == 0
