"""Physical plans: native jobs stay in the JVM, scans are pruned, joins are bounded."""

import pytest

from ripplet.plans import  text_jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "AggregateInPandas", "PythonUDTF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [text_jobs.blacklisted_word_totals, text_jobs.sorted_word_counts,
                                 text_jobs.whole_line_counts, text_jobs.blacklist_occurrences
                                 ])
def test_native_jobs_run_no_python(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_word_count_reads_only_the_body_column(spark, tables):
    plan = plan_of(text_jobs.blacklisted_word_totals(spark, tables))
    assert "ReadSchema: struct<body:string>" in plan


def test_substring_filter_reaches_the_scan(spark, tables):
    plan = plan_of(text_jobs.lines_containing(spark, tables))
    assert "StringContains(body,a)" in plan


def test_top_words_is_a_distributed_top_k(spark, tables):
    plan = plan_of(text_jobs.preview_word_counts(spark, tables))
    assert "TakeOrderedAndProject" in plan
