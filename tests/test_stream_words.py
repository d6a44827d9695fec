import os

import pytest

from ripplet.plans import stream_words as sw
from tests.compare import assert_same, duck, rows_of, sql_rows

CASES = [
    (sw.blacklist_word_count, sw.BLACKLIST_WORD_COUNT_SQL),
    (sw.dropped_word_total, sw.DROPPED_WORD_TOTAL_SQL),
    (sw.tick_line_count, sw.TICK_LINE_COUNT_SQL),
    (sw.tick_word_count, sw.BATCH_SQL_WORD_TOTALS_SQL),
    (sw.batch_sql_word_totals, sw.BATCH_SQL_WORD_TOTALS_SQL),
    (sw.trailing_window_word_totals, sw.TRAILING_WINDOW_WORD_TOTALS_SQL),
    (sw.hourly_word_state_snapshot, sw.HOURLY_WORD_STATE_SNAPSHOT_SQL),
    (sw.running_word_count, sw.RUNNING_WORD_COUNT_SQL),
    (sw.word_counts_memory_table, sw.RUNNING_WORD_COUNT_SQL),
    (sw.triggered_word_count, sw.RUNNING_WORD_COUNT_SQL),
    (sw.stateful_word_totals, sw.STATEFUL_WORD_TOTALS_SQL),
    (sw.event_time_word_windows, sw.EVENT_TIME_WORD_WINDOWS_SQL),
    (sw.watermarked_word_windows, sw.WATERMARKED_WORD_WINDOWS_ONE_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_result_sql(spark, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(rows_of(job(spark, folder)), sql_rows(duck(folder), sql))


def test_time_parts_use_the_utc_clock(spark):
    import datetime as dt

    from ripplet.functions.time import time_parts
    # A made-up instant, 16:05:09 UTC, read in a session set to another zone.
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        when = dt.datetime(2024, 3, 7, 16, 5, 9, 999, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(when,)], "ts timestamp").select(*time_parts("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (16, 5, 9)


def test_console_preview_shows_the_top_twenty_of_the_last_batch(spark, capsys):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    shown = sorted(rows_of(sw.console_preview(spark, folder)))
    want = sql_rows(duck(folder), f"""
        SELECT (row_number() OVER (ORDER BY total DESC, word))::INTEGER, word, total
        FROM ({sw.RUNNING_WORD_COUNT_SQL}) ORDER BY total DESC, word LIMIT 20""")
    assert [r[:3] for r in shown] == want
    assert "batch 0" in capsys.readouterr().out


def test_per_batch_transform_applies_the_callers_function(spark):
    from pyspark.sql import functions as F
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lengths = sw.per_batch_transform(
        spark, folder, transform=lambda df: df.agg(F.count(F.lit(1)).alias("rows")))
    want = sql_rows(duck(folder), "SELECT count(*) FROM sms_lines")[0][0]
    assert lengths.agg(F.sum("rows")).first()[0] == want
