"""The spam filter while it runs: days that arrive one by one, blocks that outlast batches and restarts."""

import os

import pytest

from ripplet.plans import spam_jobs
from ripplet.session import local_path, run_folder
from ripplet.sources.tables import read_table, table_schema
from tests.compare import assert_same, duck, rows_of, sql_rows
from tests.streams import add_frame_batches, new_tables_folder


def test_blocks_do_not_depend_on_batches_or_restarts(spark, tables):
    folder = new_tables_folder(spark)
    read_table(spark, tables, "spam_keywords").write.parquet(f"{folder}/spam_keywords.parquet")
    lines = read_table(spark, tables, "sms_lines")
    # The newest messages come first, so most spam turns up after messages that it should have held back.
    add_frame_batches(spark, folder, "sms_lines", lines.where("received_at >= '2024-03-07'"), "received_at", 2)
    spam_jobs.spam_sender_blocking(spark, folder, "restarted", max_files_per_trigger=1).count()
    add_frame_batches(spark, folder, "sms_lines", lines.where("received_at < '2024-03-07'"), "received_at", 2)
    got = spam_jobs.spam_sender_blocking(spark, folder, "restarted", max_files_per_trigger=1)
    want = sql_rows(duck(tables), spam_jobs.SPAM_SENDER_BLOCKING_SQL)
    assert len(want) > 1
    assert_same(rows_of(got), want)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_filter_counts_every_day_while_it_runs(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = sorted(sql_rows(duck(tables), spam_jobs.SPAM_FILTER_METRICS_SQL))
    lines, arrivals = read_table(spark, tables, "sms_lines"), run_folder(spark, "test_arrivals")
    os.makedirs(local_path(arrivals))
    service = spam_jobs.SpamFilter(spark, arrivals, table_schema(spark, tables, "sms_lines"),
                                   read_table(spark, tables, "spam_keywords"))
    for done, (day, *_) in enumerate(want, start=1):
        staged = run_folder(spark, "test_day")
        lines.where(f"date(received_at) = '{day}'").repartition(3).write.parquet(staged)
        os.rename(local_path(staged), os.path.join(local_path(arrivals), str(day)))
        service.catch_up()
        assert sorted(rows_of(service.metrics())) == want[:done]
    batch = lines.where(f"date(received_at) = '{want[0][0]}'")
    service._sort_out(batch, 0)  # a replay of the first batch
    service.stop()
    assert sorted(rows_of(service.metrics())) == want
    passed = service.judged.rows(spark).where("size(spam_words) = 0").count()
    assert passed == len(sql_rows(duck(tables), spam_jobs.SPAM_FREE_MESSAGES_SQL))
