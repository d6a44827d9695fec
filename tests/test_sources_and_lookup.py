"""Lookup schedule and screening, running totals, and the non-table stream sources."""

import datetime as dt
import os
import random
import time

import pandas as pd
from pyspark.sql import functions as F

from ripplet.plans import event_jobs, source_jobs, stream_words
from ripplet.session import local_path, run_folder
from tests.compare import assert_same, rows_of
from tests.streams import add_batch, new_tables_folder, failing_feed

SMS = ("msg_id long, received_at timestamp, sent_at timestamp, sender string, "
       "province_id string, body string")
KW = "id string, name string, added_at timestamp"


def utc(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def naive(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def line(msg_id, when, province, body):
    return (msg_id, when, when, "s", province, body)


def test_running_total_matches_a_plain_cumulative_sum(spark):
    random.seed(7)
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(seconds=s), random.randint(0, 5))
            for s in sorted(random.sample(range(0, 200_000), 3000))]
    df = spark.createDataFrame(rows, "t timestamp, v long")
    from ripplet.operators.running import running_total
    got = sorted(rows_of(running_total(df, "t", "v", "total", buckets=(3_600_000_000, 86_400_000_000))))
    want = pd.DataFrame(rows, columns=["t", "v"]).assign(total=lambda d: d.v.cumsum())
    assert got == [(r.t.to_pydatetime(), r.v, r.total) for r in want.itertuples()]


def test_line_feed_resumes_after_a_failure_without_gaps_or_repeats(spark):
    path = local_path(run_folder(spark, "test_feed"))
    spark.range(0, 100).select(F.col("id").alias("offset"),
                               F.concat(F.lit("line "), F.col("id")).alias("value")
                               ).repartition(3).write.parquet(path)
    got = rows_of(source_jobs.feed_lines(spark, path, rows_per_partition=10, source=failing_feed(55, f"{path}_failed")))
    assert sorted(got) == [(i, f"line {i}") for i in range(100)]


def test_line_feed_reader_holds_a_small_part_of_a_row_group(tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from ripplet.sources.feed import LineFeedReader, OffsetRange
    n = 300_000
    lines = [f"{i:0100d}" for i in range(n)]
    pq.write_table(pa.table({"value": lines, "offset": range(n)}), tmp_path / "feed.parquet", row_group_size=n,
                   use_dictionary=False)
    before, most, got = pa.total_allocated_bytes(), 0, []
    for batch in LineFeedReader({"path": str(tmp_path)}).read(OffsetRange(150_000, 250_000)):
        most = max(most, pa.total_allocated_bytes() - before)
        assert batch.schema.names == ["offset", "value"]
        got += batch.column("offset").to_pylist()
    assert got == list(range(150_000, 250_000))
    assert most < 10 << 20  # the row group has 30 MB


def test_new_text_files_only(spark):
    folder = local_path(run_folder(spark, "test_text_stream"))
    os.makedirs(folder)
    with open(os.path.join(folder, "old.txt"), "w") as f:
        f.write("old\n")
    os.utime(os.path.join(folder, "old.txt"), (time.time() - 60, time.time() - 60))
    since = int(time.time() * 1000)
    time.sleep(0.05)
    with open(os.path.join(folder, "new.txt"), "w") as f:
        f.write(" a\t\n\nb \n")
    assert sorted(rows_of(source_jobs.new_file_lines(spark, folder, since))) == [("",), (" a\t",), ("b ",)]


def test_progress_log_summary(spark):
    folder = new_tables_folder(spark)
    add_batch(spark, folder, "sms_lines", [(1, utc(4, 1), utc(4, 1), "s", "1", "a b")], SMS)
    log = os.path.join(local_path(run_folder(spark, "test_progress")), "events.jsonl")
    listener = event_jobs.ProgressLog(log)
    spark.streams.addListener(listener)
    try:
        stream_words.running_word_count(spark, folder)
        deadline = time.time() + 10
        while time.time() < deadline and "terminated" not in open(log).read():
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(listener)
    rows = rows_of(event_jobs.summarize_log_file(spark, log))
    assert len(rows) == 1
    _, _, runs, batches, input_rows, max_trigger_ms, _, failed = rows[0]
    assert (runs, input_rows, failed) == (1, 1, False) and batches >= 1 and max_trigger_ms >= 0


def test_messages_decode_and_encode(spark):
    from ripplet.sinks.writers import kafka_messages
    from ripplet.sources.messages import decode_messages, socket_lines
    raw = spark.createDataFrame([(None, bytearray(b"")), (bytearray("ké".encode()), bytearray(b"v"))],
                                "key binary, value binary")
    assert sorted(rows_of(decode_messages(raw)), key=str) == sorted([(None, ""), ("ké", "v")], key=str)
    counts = spark.createDataFrame([(None, 3), ("thermo ", 2)], "device_type string, count long")
    msgs = rows_of(kafka_messages(counts, "device_type", ["device_type", "count"]))
    assert_same(msgs, [(None, '{"device_type":null,"count":3}'),
                       ("thermo ", '{"device_type":"thermo ","count":2}')])
    lines = socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["value"]


def test_text_files_that_arrive_while_the_stream_runs(spark):
    folder = local_path(run_folder(spark, "test_arriving"))
    run = run_folder(spark, "test_arriving_run").rsplit("/", 1)[1]
    os.makedirs(folder)

    def arrive(name, text):
        with open(os.path.join(folder, f".{name}"), "w") as f:
            f.write(text)
        os.rename(os.path.join(folder, f".{name}"), os.path.join(folder, name))

    arrive("old.txt", "old\n")
    time.sleep(0.01)
    lines = source_jobs.ArrivingLines(spark, folder, run)
    arrive("a.txt", "a\n\n")
    lines.query.processAllAvailable()
    arrive("b.txt", " b\n")
    assert sorted(rows_of(lines.stop())) == [("",), (" b",), ("a",)]
    arrive("c.txt", "c\n")  # while no stream runs
    assert sorted(rows_of(source_jobs.ArrivingLines(spark, folder, run).stop())) == [("",), (" b",), ("a",), ("c",)]
