"""Parse session and hit CSV exports whose column order varies by file.

These exports need per-file column order, record numbers and multiple null tokens, none of which
Spark's CSV source supports. They are instead read as a table of raw text: `file_name`, `kind`
(sessions or hits) and `body`. A large file may span several rows, each holding a copy of the header
and a block of complete records. `records_before` is the block's record offset, and is null for the
first block of a file.

The format: an optional byte order mark, a header, then records ending in LF or CRLF. Empty lines
are skipped and nothing is trimmed. Quoted fields may hold commas, line breaks and doubled quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from clickyield.functions.csv_text import split_fields, split_records
from clickyield.functions.typed_text import (
    parse_as,
    parse_decimal,
    parse_integer,
    replace_null_tokens,
)
from clickyield.operators.frames import evaluate_once, union_all
from clickyield.schemas import RECORD_SCHEMAS
from clickyield.sources.csv_files import CsvExports, read_csv_files
from clickyield.sources.tables import has_table, read_table

FILE_ORDER = ("file_name",)
RECORD_ORDER = ("file_name", "record_no")
MISSING_SESSION_ID = "missing_session_id"
PARSE_ERROR_CODES = {
    "date": "bad_date",
    "bigint": "bad_integer",
    "double": "bad_number",
}


def open_exports(spark: SparkSession, source: str | CsvExports) -> DataFrame:
    """Read the folder's `export_files` table if it exists, otherwise the raw CSV files."""
    if isinstance(source, str) and has_table(spark, source, "export_files"):
        return read_table(spark, source, "export_files")
    return read_csv_files(spark, source)


def _split_records(files: DataFrame) -> DataFrame:
    """Split `body` into `header` column names and `lines`, whose first element is the header."""
    record_offset = (
        F.col("records_before") if "records_before" in files.columns else F.lit(None)
    )
    split_files = files.select(
        "file_name",
        "kind",
        record_offset.isNull().alias("starts_file"),
        F.coalesce(record_offset, F.lit(0)).cast("bigint").alias("records_before"),
        evaluate_once(split_records(F.col("body"))).alias("lines"),
    )
    return split_files.withColumn("header", split_fields(F.get("lines", 0)))


def identify_files(files: DataFrame) -> DataFrame:
    """Return each file's `file_name`, `kind` and a `file_id` hashed from both and its records."""

    def hash_record(line: Column, index: Column) -> Column:
        record_no = F.col("records_before") + index
        return F.when(
            (index > 0) | F.col("starts_file"), F.xxhash64(record_no, line)
        ).otherwise(0)

    hashes = F.transform("lines", hash_record)
    block_hash = F.aggregate(
        hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    digest = F.sha2(F.concat_ws("/", "kind", "file_name", F.bit_xor(block_hash)), 256)
    return (
        _split_records(files).groupBy("file_name", "kind").agg(digest.alias("file_id"))
    )


def read_records(
    files: DataFrame, kind: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse files of `kind` into one typed row per record, selecting `columns` (default: all).

    Columns are matched by header name. Missing columns, missing fields and unparseable values
    become null. Each row also has its `file_name`, 1-based `record_no`, `raw_record` and `faults`,
    an array of (column_name, raw_value, problem) validation errors.
    """
    schema = RECORD_SCHEMAS[kind]
    fields = [schema[name] for name in columns or schema.fieldNames()]
    indices = F.array(
        *(F.array_position("header", field.name).cast("int") - 1 for field in fields)
    )

    # Extract all cells in one loop. Per-column generated code would exceed the JVM's size limit.
    def get_cell(index: Column) -> Column:
        return replace_null_tokens(F.get("cells", index))

    records = (
        _split_records(files.filter(F.col("kind") == kind))
        .withColumn("places", evaluate_once(indices))
        .select("file_name", "records_before", "places", F.posexplode("lines"))
        .filter("pos > 0")
        .select(
            "file_name",
            (F.col("records_before") + F.col("pos")).alias("record_no"),
            F.col("col").alias("raw_record"),
            "places",
            evaluate_once(split_fields(F.col("col"))).alias("cells"),
        )
        .withColumn("texts", evaluate_once(F.transform("places", get_cell)))
    )
    values, checks = [], []
    for position, field in enumerate(fields):
        raw_value = F.get("texts", position)
        value = parse_as(raw_value, field.dataType)
        values.append(value.alias(field.name))
        if error_code := PARSE_ERROR_CODES.get(field.dataType.simpleString()):
            checks.append(
                F.when(
                    raw_value.isNotNull() & value.isNull(),
                    _build_validation_error(field, raw_value, error_code),
                )
            )
        elif kind == "sessions" and field.name == "session_id":
            checks.append(
                F.when(
                    raw_value.isNull(),
                    _build_validation_error(field, raw_value, MISSING_SESSION_ID),
                )
            )
    errors = F.array_compact(F.array(*checks)).alias("faults")
    return records.select(*RECORD_ORDER, *values, "raw_record", errors)


def _build_validation_error(
    field: StructField, raw_value: Column, error_code: str
) -> Column:
    return F.struct(
        F.lit(field.name).alias("column_name"),
        raw_value.alias("raw_value"),
        F.lit(error_code).alias("problem"),
    )


def has_invalid_value() -> Column:
    """Return whether a `read_records` row has a value that failed type conversion."""
    return F.exists("faults", lambda error: error["problem"] != MISSING_SESSION_ID)


def list_validation_errors(files: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Return every value that would fail a typed load, with its file name and record number.

    With `strict_dates`, an invalid date instead fails the job with an error naming the record.
    """
    errors = union_all(
        read_records(files, kind).select(*RECORD_ORDER, F.inline("faults"))
        for kind in RECORD_SCHEMAS
    )
    if not strict_dates:
        return errors
    message = F.format_string(
        "bad date '%s' in %s, record %d", "raw_value", *RECORD_ORDER
    )
    is_bad_date = F.col("problem") == PARSE_ERROR_CODES["date"]
    return errors.filter(F.when(is_bad_date, F.raise_error(message)).otherwise(True))


def infer_column_types(files: DataFrame) -> DataFrame:
    """Count values by type for each kind and column, and infer a type that fits them all."""
    cells = (
        _split_records(files)
        .select(
            "kind",
            "starts_file",
            "header",
            F.posexplode("lines").alias("line_no", "line"),
        )
        .filter("line_no > 0 OR starts_file")
        .withColumn("cells", split_fields(F.col("line")))
        .select(
            "kind",
            "line_no",
            "cells",
            F.posexplode("header").alias("place", "column_name"),
        )
    )
    raw_value = replace_null_tokens(F.get("cells", F.col("place")))
    value_class = (
        F.when(F.col("line_no") == 0, "file_count")
        .when(raw_value.isNull(), "null_values")
        .when(parse_integer(raw_value).isNotNull(), "whole_values")
        .when(parse_decimal(raw_value).isNotNull(), "decimal_values")
        .otherwise("text_values")
    )
    classes = (
        "file_count",
        "null_values",
        "whole_values",
        "decimal_values",
        "text_values",
    )
    inferred_type = (
        F.when(F.expr("text_values > 0 OR whole_values + decimal_values = 0"), "string")
        .when(F.col("decimal_values") > 0, "double")
        .otherwise("bigint")
    )
    return (
        cells.select("kind", "column_name", value_class.alias("class"))
        .groupBy("kind", "column_name")
        .agg(*(F.count_if(F.col("class") == name).alias(name) for name in classes))
        .withColumn("inferred_type", inferred_type)
    )
