"""Streaming behaviour on small replays: batch boundaries, restarts, watermarks, state."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from ripplet.plans import device_jobs, event_jobs, spam_jobs, stream_words
from ripplet.session import run_folder
from ripplet.streaming.keyed import RunningTotals
from ripplet.streaming.ticks import with_tick
from tests.compare import assert_same, duck, rows_of, sql_rows
from tests.streams import add_batch, add_frame_batches, new_tables_folder
from tests.test_plans import plan_of

SMS = ("msg_id long, received_at timestamp, sent_at timestamp, sender string, "
       "province_id string, body string")
T0 = dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def sms(msg_id, seconds, body, sent=None):
    return (msg_id, at(seconds), sent if sent is not None else at(seconds), "s", "1", body)


def clock(h: int, m: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)


def run_id_of(spark):
    return run_folder(spark, "test_run").rsplit("/", 1)[1]


def test_blacklist_word_count_resumes_without_doubling(spark):
    folder = new_tables_folder(spark)
    # Two batches of made-up lines: "a a x" then "b x A" one tick later.
    add_batch(spark, folder, "sms_lines", [sms(1, 0.5, "a a x")], SMS)
    run = run_id_of(spark)
    job = stream_words.BlacklistWordCount(spark, folder, run, max_files_per_trigger=1).run()
    assert rows_of(job.dropped().orderBy("tick_end")) == [(at(1).replace(tzinfo=None), 2, 2)]
    add_batch(spark, folder, "sms_lines", [sms(2, 3.5, "b x A")], SMS)
    job = stream_words.BlacklistWordCount(spark, folder, run, max_files_per_trigger=1).run()
    job.run()  # a restart with nothing new changes nothing
    counts = rows_of(job.counts())
    assert_same(counts, [(at(1).replace(tzinfo=None), "x", 1), (at(4).replace(tzinfo=None), "x", 1),
                         (at(4).replace(tzinfo=None), "A", 1)])
    log = rows_of(job.dropped().orderBy("tick_end"))
    assert [r[1:] for r in log] == [(2, 2), (0, 2), (0, 2), (1, 3)]  # empty ticks logged


def test_blacklist_word_count_adds_up_only_ticks_in_several_batches(spark, monkeypatch):
    folder = new_tables_folder(spark)
    # Made-up lines: the second batch continues the tick that ends at 2 s, and both have a line without a time.
    add_batch(spark, folder, "sms_lines", [sms(1, 0.5, "x a x"), sms(2, 1.2, "x y"), sms(3, 1.3, "b"),
                                           (4, None, None, "s", "1", "x c")], SMS)
    add_batch(spark, folder, "sms_lines", [sms(5, 1.9, "x  "), sms(5, 1.9, "x  "), sms(6, 3.5, " y"), sms(7, 3.6, "  "),
                                           (8, None, None, "s", "1", "x")], SMS)
    job = stream_words.BlacklistWordCount(spark, folder, max_files_per_trigger=1).run()
    one, two, four = (at(second).replace(tzinfo=None) for second in (1, 2, 4))
    expected = [(one, "x", 2), (two, "x", 3), (two, "y", 1), (four, "", 1), (four, "y", 1), (None, "x", 2)]
    assert_same(rows_of(job.counts()), expected)
    assert [r[1:] for r in rows_of(job.tick_log().orderBy("tick_end"))] == [
        (1, 3, 2, 1, 1), (4, 5, 4, 1, 2), (0, 0, 0, 0, 2), (2, 2, 2, 0, 2)]
    assert "Union" in plan_of(job.counts())
    monkeypatch.setattr(stream_words, "MOST_CUT_TICKS", 0)
    assert_same(rows_of(job.counts()), expected)


def test_stream_jobs_do_not_depend_on_batch_cuts(spark, odd_tables):
    folder = new_tables_folder(spark)
    table = spark.read.parquet(f"{odd_tables}/sms_lines.parquet")
    add_frame_batches(spark, folder, "sms_lines", table, "received_at", 4)
    con = duck(odd_tables)
    for job, sql in [(stream_words.blacklist_word_count, stream_words.BLACKLIST_WORD_COUNT_SQL),
                     (stream_words.running_word_count, stream_words.RUNNING_WORD_COUNT_SQL),
                     (stream_words.stateful_word_totals, stream_words.STATEFUL_WORD_TOTALS_SQL),
                     (stream_words.hourly_word_state_snapshot,
                      stream_words.HOURLY_WORD_STATE_SNAPSHOT_SQL)]:
        got = rows_of(job(spark, folder, max_files_per_trigger=1))
        assert_same(got, sql_rows(con, sql))


def test_running_count_restart_continues(spark):
    folder = new_tables_folder(spark)
    add_batch(spark, folder, "sms_lines", [sms(1, 1, "a b")], SMS)
    run = run_id_of(spark)
    stream_words.running_word_count(spark, folder, run)
    add_batch(spark, folder, "sms_lines", [sms(2, 2, "a")], SMS)
    assert_same(rows_of(stream_words.running_word_count(spark, folder, run)), [("a", 2), ("b", 1)])


def test_stateful_totals_follow_seed_and_order(spark):
    folder = new_tables_folder(spark)
    add_batch(spark, folder, "sms_lines", [sms(1, 1, "hello hello x")], SMS)
    add_batch(spark, folder, "sms_lines", [sms(2, 2, "x hello")], SMS)
    got = rows_of(stream_words.stateful_word_totals(spark, folder, max_files_per_trigger=1))
    assert_same(got, [(1, 1, "hello", 2), (1, 2, "hello", 3), (1, 3, "x", 1),
                      (2, 1, "x", 2), (2, 2, "hello", 4)])


def test_running_totals_number_rare_and_busy_keys_alike(spark):
    totals = RunningTotals(spark, run_folder(spark, "running_totals"), StructField("word", StringType()), {"often": 5})
    written, write = [], totals.totals.write
    totals.totals.write = lambda df, batch_id: (written.append(plan_of(df)), write(df, batch_id))
    # Made-up rows: one word is in most of them, over several minutes; some come twice, lack a word or a time.
    words = ["often"] * 300 + [f"rare {i % 150}" for i in range(200)] + [None] * 3
    rows = [(word, None if i % 50 == 7 else at(i * 37 % 600), i // 2) for i, word in enumerate(words)]
    reached, first = Counter({"often": 5}), dt.datetime.min.replace(tzinfo=dt.timezone.utc)
    for batch_id in range(2):
        batch = spark.createDataFrame(rows, "word string, received_at timestamp, msg_id long")
        got = rows_of(totals.number(with_tick(batch, "received_at", 60, "minute"), "minute", ["received_at", "msg_id"],
                                    batch_id).select("msg_id", "word", "total"))
        expected = []
        for word, time, msg_id in sorted(rows, key=lambda r: (r[1] or first, r[2])):
            reached[word] += 1
            if word is not None and time is not None:
                expected.append((msg_id, word, reached[word]))
        assert_same(got, expected)
    assert len(written) == 2 and not any("Window" in plan for plan in written)  # new totals need no order of rows


def test_trailing_windows_add_up_after_one_shuffle(spark):
    folder = new_tables_folder(spark)
    # Made-up words at these seconds, in two batches; windows that end after 600 s are added up apart from earlier ones.
    batches = [{"x": [1, 1, 12, 55, 575, 589, 590, 611], "y": [599.9]}, {"x": [5, 595, 600], "y": [580, 619]}]
    expected = Counter()
    for found in batches:
        add_batch(spark, folder, "sms_lines", [sms(i, s, word) for word in found for i, s in enumerate(found[word])]
                  + [(99, None, None, "s", "1", "no time")], SMS)
        expected.update((at((s // 10 + i) * 10).replace(tzinfo=None), word)
                        for word in found for s in found[word] for i in (1, 2, 3))
    windows = stream_words.trailing_window_word_totals(spark, folder, max_files_per_trigger=1)
    assert plan_of(windows).count("Exchange ") == 1
    assert_same(rows_of(windows), [(*window, total) for window, total in expected.items()])


def test_watermark_closes_windows_and_drops_late_rows(spark):
    folder = new_tables_folder(spark)
    # One made-up word per batch, sent at 12:02, 12:30, 12:03, 12:04 and 14:00.
    for i, (h, m) in enumerate([(12, 2), (12, 30), (12, 3), (12, 4), (14, 0)]):
        add_batch(spark, folder, "sms_lines", [(i, clock(h, m), clock(h, m), "s", "1", "w")], SMS)
    got = rows_of(stream_words.watermarked_word_windows(spark, folder, max_files_per_trigger=1))
    by_start = {r[0].strftime("%H:%M"): r[3] for r in got}
    assert by_start["11:55"] == 2 and by_start["12:00"] == 2  # 12:03 counts, 12:04 is late
    assert by_start["12:25"] == 1 and by_start["12:30"] == 1
    assert "13:55" not in by_start and "14:00" not in by_start  # still open


IMP = "impression_id long, ad_id string, impression_time timestamp, received_at timestamp"
CLK = "click_id long, ad_id string, click_time timestamp, received_at timestamp"


def days_of_ads(spark) -> str:
    """Made-up rows in three batches: ad y is clicked in time, but its click arrives two days late."""
    folder, h = new_tables_folder(spark), 3600
    for imps in ([(1, "x", 0), (2, "y", 0)], [(3, "x", 20 * h)], [(4, "x", 40 * h)]):
        add_batch(spark, folder, "ad_impressions", [(i, ad, at(s), at(s)) for i, ad, s in imps], IMP)
    for clks in ([(11, "x", 600), (12, None, 600)], [(13, "x", 20 * h)], [(14, "x", 40 * h), (15, "y", 30)]):
        add_batch(spark, folder, "ad_clicks", [(i, ad, at(s), at(s)) for i, ad, s in clks], CLK)
    return folder


def test_spam_free_messages_survive_a_restart(spark):
    folder, run = new_tables_folder(spark), run_id_of(spark)
    # Made-up messages and keywords.
    add_batch(spark, folder, "spam_keywords", [("1", "win", at(0)), ("2", "x", at(0))],
              "id string, name string, added_at timestamp")
    add_batch(spark, folder, "sms_lines", [sms(1, 1, "a x"), sms(2, 2, "win a win"), sms(1, 1, "a x")], SMS)
    spam_jobs.spam_free_messages(spark, folder, run)
    add_batch(spark, folder, "sms_lines", [sms(1, 1, "a x"), sms(2, 2, "win a win"), sms(3, 3, "Win")], SMS)
    passed = rows_of(spam_jobs.spam_free_messages(spark, folder, run))
    assert sorted(r[0] for r in passed) == [1, 3]
    spam = spark.read.parquet(f"{run_folder(spark, 'spam_free_messages', run)}/spam")
    assert rows_of(spam.select("msg_id", "spam_words")) == [(2, ("win",))]


def test_dedup_keeps_first_arrival_across_batches(spark):
    folder = new_tables_folder(spark)
    # Made-up events: a resend, a reused guid at a later time, and a row an hour late.
    schema = "guid string, event_time timestamp, received_at timestamp, kind string, payload string"
    add_batch(spark, folder, "guid_events", [("g1", at(0), at(1), "open", None),
                                             ("g1", at(0), at(2), "open", "again")], schema)
    add_batch(spark, folder, "guid_events", [("g1", at(60), at(61), "view", None),
                                             ("g2", at(120), at(121), "view", None)], schema)
    add_batch(spark, folder, "guid_events", [("g3", at(-3600), at(130), "close", None)], schema)
    once = rows_of(event_jobs.guid_dedup(spark, folder, max_files_per_trigger=1))
    assert sorted((r[0], r[2].second) for r in once) == [("g1", 1), ("g2", 1), ("g3", 10)]
    by_time = rows_of(event_jobs.guid_time_dedup_watermark(spark, folder, max_files_per_trigger=1))
    assert sorted((r[0], r[2].second) for r in by_time) == [("g1", 1), ("g1", 1), ("g2", 1)]


def test_row_wise_query_runs_under_the_continuous_trigger(spark):
    import time

    rate = spark.readStream.format("rate").option("rowsPerSecond", "50").option("numPartitions", "1").load()
    lines = rate.select(F.concat(F.lit("w "), F.col("value").cast("string"), F.lit(" ")).alias("body"))
    query = stream_words.start_continuous(stream_words.line_word_counts(lines),
                                          run_folder(spark, "test_continuous"),
                                          query_name="continuous_word_counts")
    try:
        deadline = time.time() + 30
        while time.time() < deadline and spark.sql("SELECT * FROM continuous_word_counts").count() == 0:
            time.sleep(0.5)
    finally:
        query.stop()
    rows = spark.sql("SELECT DISTINCT words FROM continuous_word_counts").collect()
    assert [r.words for r in rows] == [2]


def test_dedup_state_survives_a_restart(spark):
    folder = new_tables_folder(spark)
    schema = "guid string, event_time timestamp, received_at timestamp, kind string, payload string"
    add_batch(spark, folder, "guid_events", [("g1", at(0), at(1), "open", None)], schema)
    run = run_id_of(spark)
    assert len(rows_of(event_jobs.guid_dedup(spark, folder, run))) == 1
    add_batch(spark, folder, "guid_events", [("g1", at(0), at(5), "open", "resent"),
                                             ("g2", at(3), at(6), "view", None)], schema)
    again = rows_of(event_jobs.guid_dedup(spark, folder, run))
    assert sorted((r[0], r[4]) for r in again) == [("g1", None), ("g2", None)]


def test_batch_failing_after_its_write_is_not_counted_twice(spark):
    import pytest

    folder = new_tables_folder(spark)
    add_batch(spark, folder, "sms_lines", [sms(1, 0.5, "a x")], SMS)
    add_batch(spark, folder, "sms_lines", [sms(2, 1.5, "x b")], SMS)
    run = run_id_of(spark)

    class FailsOnce(stream_words.BlacklistWordCount):
        failed = False

        def _handle(self, batch, batch_id):
            super()._handle(batch, batch_id)
            if batch_id == 1 and not FailsOnce.failed:
                FailsOnce.failed = True
                raise RuntimeError("made-up failure after the batch was written")

    with pytest.raises(Exception):
        FailsOnce(spark, folder, run, max_files_per_trigger=1).run()
    job = FailsOnce(spark, folder, run, max_files_per_trigger=1).run()
    assert_same(rows_of(job.counts()), [(at(1).replace(tzinfo=None), "x", 1),
                                        (at(2).replace(tzinfo=None), "x", 1)])
    assert [r[1:] for r in rows_of(job.dropped().orderBy("tick_end"))] == [(1, 1), (1, 2)]


def test_device_states_survive_batch_cuts_and_a_restart(spark, odd_tables):
    folder, run = new_tables_folder(spark), run_id_of(spark)
    table, con = spark.read.parquet(f"{odd_tables}/device_readings.parquet"), duck(odd_tables)
    middle = table.select(F.percentile_approx("received_at", 0.5)).first()[0]
    add_frame_batches(spark, folder, "device_readings", table.where(F.col("received_at") < F.lit(middle)), "received_at", 2)
    device_jobs.device_state_hourly(spark, folder, run, max_files_per_trigger=1)
    add_frame_batches(spark, folder, "device_readings", table.where(F.col("received_at") >= F.lit(middle)), "received_at", 2)
    got = rows_of(device_jobs.device_state_hourly(spark, folder, run, max_files_per_trigger=1))
    assert_same(got, sql_rows(con, device_jobs.DEVICE_STATE_HOURLY_SQL))
