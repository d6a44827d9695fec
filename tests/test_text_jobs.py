import pytest

from ripplet.plans import text_jobs as tj
from tests.compare import assert_same, duck, rows_of, sql_rows

CASES = [
    (tj.blacklisted_word_totals, tj.BLACKLISTED_WORD_TOTALS_SQL, False),
    (tj.word_one_pairs, tj.WORD_ONE_PAIRS_SQL, False),
    (tj.sorted_word_counts, tj.SORTED_WORD_COUNTS_SQL, True),
    (tj.preview_word_counts, tj.PREVIEW_WORD_COUNTS_SQL, True),
    (tj.whole_line_counts, tj.WHOLE_LINE_COUNTS_SQL, False),
    (tj.sum_line_lengths, tj.SUM_LINE_LENGTHS_SQL, False),
    (tj.line_substring_counts, tj.LINE_SUBSTRING_COUNTS_SQL, False),
    (tj.lines_containing, tj.LINES_CONTAINING_A_SQL, False),
    (tj.blacklist_occurrences, tj.BLACKLIST_OCCURRENCES_SQL, False),
    (tj.user_filtered_lines, tj.USER_FILTERED_LINES_SQL, False),
    (tj.user_split_words, tj.USER_SPLIT_WORDS_SQL, False),
    (tj.user_split_words_sql, tj.USER_SPLIT_WORDS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, job, sql, ordered, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(rows_of(job(spark, folder)), sql_rows(duck(folder), sql), ordered=ordered)


def test_tokens_follow_jvm_split(spark):
    from ripplet.operators.words import word_occurrences
    # Lines made up for the test, covering every empty-token rule.
    lines = ["", "  ", " a", "a  a", "a  ", "a\ta", "x y", "Hello, hello"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id int, body string")
    got = {}
    for r in word_occurrences(df, keep=["id"], position=True).collect():
        got.setdefault(r.id, []).append((r.position, r.word))
    assert [[w for _, w in sorted(got.get(i, []))] for i in range(len(lines))] == [
        [""], [], ["", "a"], ["a", "", "a"], ["a"], ["a\ta"], ["x", "y"], ["Hello,", "hello"]]


def test_kept_plus_dropped_equals_all_words(spark, tables):
    from pyspark.sql import functions as F
    kept = tj.blacklisted_word_totals(spark, tables).agg(F.sum("total")).first()[0]
    dropped = tj.blacklist_occurrences(spark, tables).agg(F.sum("occurrences")).first()[0]
    assert kept + dropped == tj.word_one_pairs(spark, tables).count()


def test_blacklist_join_is_broadcast(spark, tables):
    plan = tj.blacklisted_word_totals(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_lengths_in_code_points_and_utf16_units(spark):
    from pyspark.sql import functions as F

    from ripplet.functions.text import utf16_length
    # Made-up text with a character outside the Basic Multilingual Plane.
    df = spark.createDataFrame([("a\U0001F600b",)], "t string")
    row = df.select(F.length("t"), utf16_length("t")).first()
    assert tuple(row) == (3, 4)
