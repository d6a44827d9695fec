"""Jobs over a folder of small record files: people (JSON, ``age,name``, ``name,age``,
``name;age``) and salaries (JSON).

Each job takes the session and the folder that holds the files (``people/json/...``,
``salaries/json/...`` and so on). Jobs that reject lines write them, with file name and line
number, to a quarantine table in the run folder (``ripplet.session.run_folder``) and return
their good rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplet.operators import records, udx
from ripplet.session import run_folder
from ripplet.sinks.batch_table import BatchTable
from ripplet.sources import files
from ripplet.streaming import runner

JSON_PEOPLE = "people/json/"
TYPED_PEOPLE = "people/typed/"
NAMED_PEOPLE = "people/named/"
CSV_PEOPLE = "people/csv/"
JSON_SALARIES = "salaries/json/"


def _write_aside(df: DataFrame, folder: str) -> None:
    df.write.mode("overwrite").parquet(folder)


def _parsed_with_quarantine(spark: SparkSession, root: str, prefix: str, fields: list[str],
                            job: str) -> DataFrame:
    """Parse JSON lines under ``prefix``, writing malformed ones aside; returns parsed rows
    (lines are read and parsed twice, once per output, which keeps nothing cached)."""
    lines = files.read_lines(spark, root, prefix, line_numbers=True)
    parsed = records.parse_json_lines(lines, fields)
    _write_aside(records.malformed_json(parsed).select("file_name", "line_no", "value"),
                 f"{run_folder(spark, job)}/quarantine")
    return parsed


def scan_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``, blank lines kept: ``value``."""
    return files.read_lines(spark, root).select("value")


def whole_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: relative ``file_name`` and whole ``content``."""
    return files.read_whole_files(spark, root)


def people_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """People JSON lines as ``name, age bigint`` (types read per record); malformed lines set
    aside."""
    parsed = _parsed_with_quarantine(spark, root, JSON_PEOPLE, ["name", "age"], "people_json_scan")
    return records.people_from_json(parsed)


def people_json_declared_schema(spark: SparkSession, root: str) -> DataFrame:
    """People JSON lines under the declared schema ``name string, age int``."""
    parsed = _parsed_with_quarantine(spark, root, JSON_PEOPLE, ["name", "age"],
                                     "people_json_declared_schema")
    return records.people_from_json_declared(parsed)


def people_names(spark: SparkSession, root: str) -> DataFrame:
    """The name of every person record, nulls kept, as written."""
    return people_json_scan(spark, root).select("name")


def people_age_plus_one(spark: SparkSession, root: str) -> DataFrame:
    """Every person record with ``age + 1`` (null stays null)."""
    return people_json_scan(spark, root).select(
        "name", (F.col("age") + 1).alias("age_plus_one"))


def people_over(spark: SparkSession, root: str, age: int = 21) -> DataFrame:
    """Person records strictly older than ``age`` (null ages dropped)."""
    return people_json_scan(spark, root).where(F.col("age") > age)


def people_age_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per age; null ages form one group."""
    return people_json_scan(spark, root).groupBy("age").agg(F.count(F.lit(1)).alias("total"))


def conform_people_schema(spark: SparkSession, root: str) -> DataFrame:
    """People records bound by name to ``name string, age int`` (out-of-range ages null)."""
    return records.conform(people_json_scan(spark, root), records.PERSON_SCHEMA)


def global_view_people_query(spark: SparkSession, root: str, view: str = "people") -> DataFrame:
    """Register the people records application-wide and select them from a second session."""
    people_json_scan(spark, root).createOrReplaceGlobalTempView(view)
    other = spark.newSession()
    return other.sql(f"SELECT * FROM global_temp.{view}")


def udf_increment_ages(spark: SparkSession, root: str) -> DataFrame:
    """``age + 1`` through a vectorized user function; null stays null."""
    add_one = udx.map_column(udx.plus_one, "long")
    return people_json_scan(spark, root).select("name", add_one("age").alias("age_plus_one"))


def teen_people_labels(spark: SparkSession, root: str, view: str = "people_typed") -> DataFrame:
    """``age,name`` lines to typed people; ages 13 to 19 chosen with SQL over a temporary view
    and labelled ``Name: <name>``. Invalid lines are set aside."""
    lines = files.read_lines(spark, root, TYPED_PEOPLE, line_numbers=True)
    people, invalid = records.people_from_typed_lines(lines)
    _write_aside(invalid.select("file_name", "line_no", "value"),
                 f"{run_folder(spark, 'teen_people_labels')}/quarantine")
    people.createOrReplaceTempView(view)
    return spark.sql(f"SELECT concat('Name: ', name) AS label FROM {view} "
                     "WHERE age BETWEEN 13 AND 19")


def dynamic_people_labels(spark: SparkSession, root: str, schema_names: str = "name age"
                          ) -> DataFrame:
    """``name,age`` lines to string columns from a schema built at run time, labelled
    ``name:<name>``; lines with too few fields set aside."""
    lines = files.read_lines(spark, root, NAMED_PEOPLE, line_numbers=True)
    rows, aside = records.people_from_named_lines(lines, schema_names)
    _write_aside(aside.select("file_name", "line_no", "value"),
                 f"{run_folder(spark, 'dynamic_people_labels')}/quarantine")
    return rows.select("*", records.label("name:", "name").alias("label"))


def people_csv_stream(spark: SparkSession, root: str, run_id: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``name;age`` files of the csv folder with the declared schema
    ``name string, age int``; the checkpoint keeps each file from being read twice."""
    folder = run_folder(spark, "people_csv_stream", run_id)
    out = BatchTable(f"{folder}/out")
    lines = files.stream_text_lines(spark, f"{root.rstrip('/')}/{CSV_PEOPLE}", max_files_per_trigger)
    runner.run_batches(records.people_from_split_lines(lines, ";"), out, f"{folder}/checkpoint")
    return out.rows(spark).select("name", "age")


def typed_people_stream(spark: SparkSession, root: str, run_id: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``name,age`` text lines typed to ``name string, age int``."""
    folder = run_folder(spark, "typed_people_stream", run_id)
    out = BatchTable(f"{folder}/out")
    lines = files.stream_text_lines(spark, f"{root.rstrip('/')}/{NAMED_PEOPLE}",
                                    max_files_per_trigger)
    runner.run_batches(records.people_from_split_lines(lines, ","), out, f"{folder}/checkpoint")
    return out.rows(spark).select("name", "age")


def people_ingest_all_formats(spark: SparkSession, root: str, run_id: str | None = None
                              ) -> DataFrame:
    """All people formats into one validated table; invalid lines go to a quarantine table.
    Both tables are written to the run folder; the people table is read back."""
    folder = run_folder(spark, "people_ingest_all_formats", run_id)
    lines = files.read_lines(spark, root, "people/", line_numbers=True)
    people, rejected = records.ingest_people(lines)
    people.write.mode("overwrite").parquet(f"{folder}/people")
    rejected.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/people")


def _salaries(spark: SparkSession, root: str, job: str) -> DataFrame:
    parsed = _parsed_with_quarantine(spark, root, JSON_SALARIES, ["name", "salary"], job)
    return records.salaries_from_json(parsed)


def salary_average(spark: SparkSession, root: str, function_name: str = "my_average") -> DataFrame:
    """Average salary with the registered aggregate ``my_average`` called from SQL; NaN when
    there are no salaries."""
    _salaries(spark, root, "salary_average").createOrReplaceTempView("salaries")
    udx.register_average(spark, function_name)
    return spark.sql(udx.AVERAGE_SQL.format(name=function_name, result="average_salary",
                                            column="salary", view="salaries"))


def salary_average_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Average salary per file as a mergeable aggregate: partial (sum, count) buffers per
    partition, merged per file. NaN for a file without salaries."""
    average = udx.Average().apply(_salaries(spark, root, "salary_average_by_file"),
                                  "file_name", "salary", "average_salary")
    names = files.read_lines(spark, root, JSON_SALARIES).select("file_name").distinct()
    return names.join(average, "file_name", "left").select(
        "file_name", F.coalesce("average_salary", F.lit(float("nan"))).alias("average_salary"))


def salary_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Records, salaries, distinct names, and mean, maximum and minimum salary."""
    return records.salary_aggregates(_salaries(spark, root, "salary_aggregates"))
