import os

import pytest

from ripplet.plans import device_jobs as dj
from tests.compare import assert_same, duck, rows_of, sql_rows

CASES = [
    (dj.device_signal_filter, dj.DEVICE_SIGNAL_FILTER_SQL),
    (dj.device_type_running_count, dj.DEVICE_TYPE_RUNNING_COUNT_SQL),
    (dj.device_type_running_avg, dj.DEVICE_TYPE_RUNNING_AVG_SQL),
    (dj.device_stream_sql_count, dj.DEVICE_STREAM_SQL_COUNT_SQL),
    (dj.device_type_static_join, dj.DEVICE_TYPE_STATIC_JOIN_SQL),
    (dj.device_readings_keep_all_outer, dj.DEVICE_READINGS_KEEP_ALL_OUTER_SQL),
    (dj.device_types_keep_all_outer, dj.DEVICE_TYPES_KEEP_ALL_OUTER_SQL),
    (dj.device_window_static_join, dj.DEVICE_WINDOW_STATIC_JOIN_SQL),
    (dj.device_type_count_snapshots, dj.DEVICE_TYPE_COUNT_SNAPSHOTS_SQL),
    (dj.device_stream_file_sinks, dj.DEVICE_ROWS_SQL),
    (dj.observed_signal_sum, dj.OBSERVED_SIGNAL_SUM_SQL),
    (dj.device_partition_writer, dj.DEVICE_ROWS_SQL),
    (dj.device_alert_readings, dj.DEVICE_ALERT_READINGS_SQL),
    (dj.device_daily_signal_stats, dj.DEVICE_DAILY_SIGNAL_STATS_SQL),
    (dj.device_state_hourly, dj.DEVICE_STATE_HOURLY_SQL),
]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_device_job_matches_result_sql(spark, odd, job, sql):
    assert_same(rows_of(job(spark, odd)), sql_rows(duck(odd), sql))


def test_every_file_format_reads_back_the_same_rows(spark, odd):
    from ripplet.session import run_folder
    folder = run_folder(spark, "file_sink_round_trip")
    for fmt in dj.FILE_FORMATS:
        from ripplet.sinks import writers
        writers.stream_to_files(dj._readings(spark, odd), fmt, f"{folder}/{fmt}",
                                f"{folder}/checkpoint_{fmt}")
    want = rows_of(dj.file_sink_contents(spark, odd, folder, "parquet"))
    assert len(want) == sql_rows(duck(odd), "SELECT count(*) FROM device_readings")[0][0]
    for fmt in ("orc", "json", "csv"):
        assert_same(rows_of(dj.file_sink_contents(spark, odd, folder, fmt)), want)


def test_file_sink_restart_adds_no_duplicates(spark, odd):
    from ripplet.session import run_folder
    run = run_folder(spark, "file_sink_restart").rsplit("/", 1)[1]
    first = dj.device_stream_file_sinks(spark, odd, run_id=run, formats=("parquet",)).count()
    again = dj.device_stream_file_sinks(spark, odd, run_id=run, formats=("parquet",)).count()
    assert first == again
