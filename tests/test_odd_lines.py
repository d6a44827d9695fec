"""Lines and numbers that look right at first sight. All of them are made up for the test."""

from pyspark.sql import functions as F

from ripplet.functions.text import digits_int, strict_int
from ripplet.operators import records
from ripplet.plans import record_jobs, source_jobs
from tests.streams import failing_feed


def test_numbers_with_a_line_break_are_no_numbers(spark):
    df = spark.createDataFrame([("15\r",), ("19\n",), ("7",)], "v string")
    got = [tuple(r) for r in df.select(strict_int("v"), digits_int("v")).collect()]
    assert got == [(None, None), (None, None), (7, 7)]


def test_json_lines_must_end_with_their_object(spark):
    values = ['{"name":"T","age":3} trailing', '{"name":"A","age":"19\\n"}', '{"name":"B","age":4} ',
              '{"name":"C"},{"name":"D"}', '{"name":"E"', "[1]"]
    parsed = records.parse_json_lines(spark.createDataFrame([(v,) for v in values], "value string"), ["name", "age"])
    assert [tuple(r) for r in records.people_from_json(parsed).collect()] == [("A", None), ("B", 4)]
    assert records.malformed_json(parsed).count() == 4


def test_streamed_people_keep_names_as_written(spark, tmp_path):
    folder = tmp_path / record_jobs.CSV_PEOPLE
    folder.mkdir(parents=True)
    (folder / "a.txt").write_bytes(b";30\n   \nAnn\rB;5\n\nEve; 7 ")
    got = {tuple(r) for r in record_jobs.people_csv_stream(spark, str(tmp_path)).collect()}
    assert got == {("", 30), ("   ", None), ("Ann\rB", 5), ("Eve", 7)}


def test_line_feed_gives_all_rows_after_a_failure(spark, tmp_path):
    spark.range(100).select(F.col("id").alias("offset"), F.col("id").cast("string").alias("value")
                            ).write.parquet(f"{tmp_path}/feed")
    got = source_jobs.feed_lines(spark, f"{tmp_path}/feed", rows_per_partition=30, source=failing_feed(45, f"{tmp_path}/failed"))
    assert (tmp_path / "failed").exists()
    assert got.count() == 100
