"""Parsing person and salary records from text lines, with invalid lines set aside.

Input lines carry ``file_name`` and ``value`` (and ``line_no`` when a quarantine is wanted).
JSON is parsed once per line into a VARIANT; field types are read from the parsed value, so
"a JSON integer" and "a string of digits" are told apart without a schema-inference pass over
the data. Everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ripplet.functions.text import digits_int, field, java_trim, label, split_words, strict_int

PERSON_SCHEMA = StructType([StructField("name", StringType(), True),
                            StructField("age", IntegerType(), True)])


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_json_lines(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Parse ``value`` as a JSON object. Adds ``_blank`` (empty or white-space line), ``_valid``
    (a complete JSON object) and, per field, ``<f>_text`` (the value as text), ``<f>_type``
    (its JSON type: BIGINT, STRING, DECIMAL(..), VOID, ...) and ``<f>_long`` (a JSON integer)."""
    # Parsed as the only element of an array, since the parser overlooks text behind a value.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]")))
    alone = F.col("value").rlike(r"\}\s*\z") & F.try_variant_get(whole, "$[1]", "variant").isNull()
    v = F.when(alone, F.try_variant_get(whole, "$[0]", "variant"))
    out = lines.withColumn("_v", v).withColumn("_blank", F.trim("value") == "")
    out = out.withColumn("_valid", F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"),
                                              F.lit(False)))
    cols = []
    for f in fields:
        path = f"$.{f}"
        cols += [F.try_variant_get("_v", path, "string").alias(f"{f}_text"),
                 _json_type(F.col("_v"), path).alias(f"{f}_type"),
                 F.when(_json_type(F.col("_v"), path) == "BIGINT",
                        F.try_variant_get("_v", path, "bigint")).alias(f"{f}_long")]
    return out.select("*", *cols).drop("_v")


def json_whole_number(text: str, typ: str, long_: str) -> Column:
    """A JSON integer, or a JSON string of decimal digits, as a bigint; else null."""
    digits = F.col(text).rlike(r"^[0-9]+\z")
    return F.coalesce(F.col(long_), F.when((F.col(typ) == "STRING") & digits,
                                           F.col(text).try_cast("bigint")))


def malformed_json(parsed: DataFrame) -> DataFrame:
    """Lines that are neither blank nor a complete JSON object."""
    return parsed.where(~F.col("_blank") & ~F.col("_valid"))


def people_from_json(parsed: DataFrame) -> DataFrame:
    """``name, age bigint`` per JSON person (types read per record): name as text, age a
    JSON integer or a string of digits."""
    return parsed.where(F.col("_valid")).select(
        F.col("name_text").alias("name"),
        json_whole_number("age_text", "age_type", "age_long").alias("age"))


def people_from_json_declared(parsed: DataFrame) -> DataFrame:
    """``name string, age int`` under a declared schema: name only when it is a JSON string,
    age only when it is a JSON integer in int range; nothing else is converted."""
    return parsed.where(F.col("_valid")).select(
        F.when(F.col("name_type") == "STRING", F.col("name_text")).alias("name"),
        F.col("age_long").try_cast("int").alias("age"))


def people_from_typed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines ``age,name``: valid when there is a comma and the first field is an optional
    minus and digits in int range, with nothing else. Returns (people, invalid lines);
    people have ``age int, name string`` (name as written, possibly empty)."""
    age = strict_int(field("value", ",", 0))
    checked = lines.withColumn("age", age).withColumn(
        "_ok", F.col("value").contains(",") & F.col("age").isNotNull())
    people = checked.where("_ok").select("age", field("value", ",", 1).alias("name"))
    return people, checked.where(~F.col("_ok")).drop("age", "_ok")


def dynamic_schema(names: str) -> StructType:
    """A schema of nullable string columns built from a space-separated list of names."""
    return StructType([StructField(n, StringType(), True) for n in names.split()])


def people_from_named_lines(lines: DataFrame, schema_names: str = "name age"
                            ) -> tuple[DataFrame, DataFrame]:
    """Lines ``name,age`` into all-string columns from a schema built at run time.

    Split like ``String.split(",")`` (trailing empty fields dropped); lines with fewer fields
    than the schema are set aside. The first field is kept as written, the others trimmed of
    characters up to U+0020. Returns (rows, set-aside lines).
    """
    schema = dynamic_schema(schema_names)
    n = len(schema.fields)
    tokens = split_words("value", ",")
    checked = lines.withColumn("_tok", tokens).withColumn("_ok", F.size("_tok") >= n)
    cols = [(F.col("_tok")[i] if i == 0 else java_trim(F.col("_tok")[i])).alias(f.name)
            for i, f in enumerate(schema.fields)]
    rows = checked.where("_ok").select(*cols).to(schema)
    return rows, checked.where(~F.col("_ok")).drop("_tok", "_ok")


def people_from_delimited(rows: DataFrame) -> DataFrame:
    """Raw ``name, age`` text columns to ``name string, age int``: age when it is decimal
    digits in int range once surrounding spaces are removed, else null."""
    return rows.select("name", digits_int("age").alias("age"))


def people_from_split_lines(lines: DataFrame, sep: str) -> DataFrame:
    """Non-empty lines ``name<sep>age`` to ``name, age int`` (name as written)."""
    return (lines.where(F.col("value") != "")
            .select(field("value", sep, 0).alias("name"),
                    digits_int(field("value", sep, 1)).alias("age")))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name: reorder, and cast each column to its type,
    with values that do not fit becoming null."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
                     ).to(schema)


def labelled(people: DataFrame, prefix: str, col: str = "name") -> DataFrame:
    return people.select(label(prefix, col).alias("label"))


def salaries_from_json(parsed: DataFrame) -> DataFrame:
    """``file_name, name, salary`` per parsed salary record: salary only when a JSON integer."""
    return parsed.where(F.col("_valid")).select(
        "file_name", F.col("name_text").alias("name"), F.col("salary_long").alias("salary"))


def salary_aggregates(salaries: DataFrame) -> DataFrame:
    """Record and salary counts, distinct names, and average, max and min salary."""
    return salaries.agg(
        F.count(F.lit(1)).alias("records"),
        F.count("salary").alias("salaries"),
        F.count_distinct("name").alias("distinct_names"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"))


# Which people formats exist, their folder and how a line is read.
PEOPLE_FORMATS = {
    "json": "people/json/",
    "typed": "people/typed/",     # age,name
    "named": "people/named/",     # name,age
    "csv": "people/csv/",         # name;age
}


def ingest_people(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All four people formats to one validated table ``file_name, line_no, name, age``.

    A line is valid when it yields an age of decimal digits in int range once surrounding
    spaces are removed (for JSON: an integer in int range or such a string) and, for the text
    formats, at least two fields. Returns (people, set-aside lines with their value).
    """
    fn = F.col("file_name")
    is_json = fn.startswith(PEOPLE_FORMATS["json"])
    parsed = parse_json_lines(lines.where(is_json), ["name", "age"])
    json_age = F.coalesce(
        F.col("age_long").try_cast("int"),
        F.when(F.col("age_type") == "STRING", digits_int("age_text")))
    json_people = parsed.select("file_name", "line_no", "value",
                                F.when(F.col("_valid"), F.col("name_text")).alias("name"),
                                F.when(F.col("_valid"), json_age).alias("age"))

    text = lines.where(~is_json & (fn.startswith(PEOPLE_FORMATS["typed"])
                                   | fn.startswith(PEOPLE_FORMATS["named"])
                                   | fn.startswith(PEOPLE_FORMATS["csv"])))
    sep = F.when(fn.startswith(PEOPLE_FORMATS["csv"]), F.lit(";")).otherwise(F.lit(","))
    parts = F.split(F.col("value"), sep, -1)
    age_first = fn.startswith(PEOPLE_FORMATS["typed"])
    text_people = text.select(
        "file_name", "line_no", "value",
        F.when(F.size(parts) >= 2, F.when(age_first, parts[1]).otherwise(parts[0])).alias("name"),
        F.when(F.size(parts) >= 2, digits_int(F.when(age_first, parts[0]).otherwise(parts[1])))
        .alias("age"))
    both = json_people.unionByName(text_people)
    good = both.where(F.col("age").isNotNull())
    people = good.select("file_name", F.col("line_no").cast("int"), "name", "age")
    rejected = both.where(F.col("age").isNull()).select("file_name", "line_no", "value")
    return people, rejected
