import os

import pytest

from ripplet.plans import event_jobs
from tests.compare import assert_same, duck, rows_of, sql_rows


def test_progress_quarantine_holds_unparsable_lines(spark, odd_tables):
    from ripplet.session import run_folder
    run = "progress-quarantine-check"
    event_jobs.query_progress_summary(spark, odd_tables, run_id=run).count()
    bad = rows_of(spark.read.parquet(f"{run_folder(spark, 'query_progress_summary', run)}/quarantine"))
    want = sql_rows(duck(odd_tables), "SELECT DISTINCT value FROM listener_log WHERE NOT json_valid(value)")
    assert_same(bad, want)
