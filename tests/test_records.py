"""Record parsing on small made-up files, odd lines included, against hand-worked results."""

import os

import pytest

from ripplet.plans import record_jobs
from ripplet.session import local_path, run_folder
from ripplet.sinks.batch_table import BatchTable
from ripplet.sources.files import stream_text_lines
from ripplet.streaming import runner
from tests.compare import assert_same, rows_of

# Made-up record files: cut-off JSON, numbers as strings, padded and empty fields, extra fields.
FILES = {
    "people/json/a.json": ['{"name": "Ann", "age": 23}', '{"name": "Bo", "age": "19"}', "",
                           '{"name": "Cy", "age": ', '{"age": 40}', '{"name": 5, "age": 21}',
                           '{"name": "Di", "age": 99999999999}', '{"name": null, "age": " 7"}',
                           '{"name": "Ed", "age": 2.5}', "[1, 2]"],
    "people/typed/t.txt": ["15,Fay", " 16,Gus", "x17,Hal", "13,", "19, Ike\t", "-3,Jo", "",
                           "20,Kim", "99999999999,Lu", "14,Mo,extra"],
    "people/named/n.txt": ["Ned, 30", " Ola\t, 4", "Pip", "Quin, x5", "Rae,12,extra", "",
                           "Sal,", ",7"],
    "people/csv/c.csv": ["Tom;30", " Uma\t;25", "Vic; 43;x", "Wes;", "Xia;x1", "", "Yan;99999999999"],
    "salaries/json/s.json": ['{"name": "Ann", "salary": 3000}', '{"name": "Bo", "salary": 4500}',
                             '{"name": "Cy", "salary": 3500}', '{"name": "Di", "salary": 4000}',
                             '{"name": "Ed", "salary": null}', '{"name": "Ann", "salary": "5"}',
                             "{salary: 1"],
    "salaries/json/cut.json": ['{"name": "Flo", "sal'],
    "salaries/json/empty.json": ['{"name": "Zed"}'],
}


@pytest.fixture(scope="module")
def root(spark):
    folder = local_path(run_folder(spark, "test_record_files"))
    for name, lines in FILES.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    return folder


def test_lines_keep_blanks_and_number_from_one(spark, root):
    from ripplet.sources import files
    got = rows_of(files.read_lines(spark, root, "people/typed/", line_numbers=True))
    want = [("people/typed/t.txt", i + 1, v) for i, v in enumerate(FILES["people/typed/t.txt"])]
    assert_same(got, want)


def test_whole_files(spark, root):
    got = dict(rows_of(record_jobs.whole_file_scan(spark, root)))
    assert got["people/csv/c.csv"] == "".join(v + "\n" for v in FILES["people/csv/c.csv"])


def test_json_people_types_read_per_record(spark, root):
    got = rows_of(record_jobs.people_json_scan(spark, root))
    assert_same(got, [("Ann", 23), ("Bo", 19), (None, 40), ("5", 21), ("Di", 99999999999),
                      (None, None), ("Ed", None)])
    declared = rows_of(record_jobs.people_json_declared_schema(spark, root))
    assert_same(declared, [("Ann", 23), ("Bo", None), (None, 40), (None, 21), ("Di", None),
                           (None, None), ("Ed", None)])
    assert_same(rows_of(record_jobs.conform_people_schema(spark, root)),
                [("Ann", 23), ("Bo", 19), (None, 40), ("5", 21), ("Di", None), (None, None),
                 ("Ed", None)])


def test_typed_lines_strict_ages_through_sql(spark, root):
    got = rows_of(record_jobs.teen_people_labels(spark, root))
    assert_same(got, [("Name: Fay",), ("Name: ",), ("Name:  Ike\t",), ("Name: Mo",)])


def test_named_lines_with_runtime_schema(spark, root):
    got = rows_of(record_jobs.dynamic_people_labels(spark, root))
    assert_same(got, [("Ned", "30", "name:Ned"), (" Ola\t", "4", "name: Ola\t"),
                      ("Quin", "x5", "name:Quin"), ("Rae", "12", "name:Rae"), ("", "7", "name:")])


def test_streamed_delimited_people(spark, root):
    csv = rows_of(record_jobs.people_csv_stream(spark, root))
    assert_same(csv, [("Tom", 30), (" Uma\t", 25), ("Vic", 43), ("Wes", None), ("Xia", None),
                      ("Yan", None)])
    named = rows_of(record_jobs.typed_people_stream(spark, root))
    assert_same(named, [("Ned", 30), (" Ola\t", 4), ("Pip", None), ("Quin", None),
                        ("Rae", 12), ("Sal", None), ("", 7)])


def test_streamed_files_are_batched_by_size(spark, tmp_path):
    for i in range(12):  # made-up lines of 8 bytes
        (tmp_path / f"{i}.txt").write_text(f"n{i:02};{i:03}\n")
    for limit, batches in ((48, 2), (1 << 20, 1)):
        out = BatchTable(f"{run_folder(spark, 'sized_batches')}/out")
        runner.run_batches(stream_text_lines(spark, str(tmp_path), max_bytes_per_trigger=limit), out,
                           run_folder(spark, "sized_batches"))
        rows = out.read(spark).collect()
        assert len({r["value"] for r in rows}) == len(rows) == 12
        assert len({r["batch_id"] for r in rows}) == batches


def test_ingest_all_formats_sets_invalid_lines_aside(spark, root):
    got = rows_of(record_jobs.people_ingest_all_formats(spark, root))
    j, t, n, c = "people/json/a.json", "people/typed/t.txt", "people/named/n.txt", "people/csv/c.csv"
    assert_same(got, [(j, 1, "Ann", 23), (j, 2, "Bo", 19), (j, 5, None, 40), (j, 6, "5", 21),
                      (j, 8, None, 7),
                      (t, 1, "Fay", 15), (t, 2, "Gus", 16), (t, 4, "", 13), (t, 5, " Ike\t", 19),
                      (t, 8, "Kim", 20), (t, 10, "Mo", 14),
                      (n, 1, "Ned", 30), (n, 2, " Ola\t", 4), (n, 5, "Rae", 12), (n, 8, "", 7),
                      (c, 1, "Tom", 30), (c, 2, " Uma\t", 25), (c, 3, "Vic", 43)])


def test_salary_aggregates_and_averages(spark, root):
    avg = rows_of(record_jobs.salary_average(spark, root))
    assert avg == [(3750.0,)]
    per_file = dict(rows_of(record_jobs.salary_average_by_file(spark, root)))
    assert per_file.pop("salaries/json/cut.json") == "NaN"  # no whole line in it
    assert per_file["salaries/json/s.json"] == 3750.0 and per_file["salaries/json/empty.json"] == "NaN"
    assert rows_of(record_jobs.salary_aggregates(spark, root)) == [(7, 4, 6, 3750.0, 4500, 3000)]


def test_ingest_quarantine_holds_every_rejected_line(spark, root):
    run = "quarantine-check"
    record_jobs.people_ingest_all_formats(spark, root, run_id=run).count()
    folder = run_folder(spark, "people_ingest_all_formats", run)
    rejected = rows_of(spark.read.parquet(f"{folder}/quarantine"))
    people_lines = sum(len(v) for k, v in FILES.items() if k.startswith("people/"))
    assert len(rejected) == people_lines - 18
    assert ("people/typed/t.txt", 3, "x17,Hal") in rejected
    assert ("people/json/a.json", 4, '{"name": "Cy", "age": ') in rejected
