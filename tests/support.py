"""Helpers for building small test inputs and comparing results. All test data is synthetic."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickyield import schemas
from clickyield.sources.tables import SCHEMAS

TARGET_ACTION = "sub_submit_success"
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a Parquet file in `data_dir` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table_rows in tables.items():
        table = pa.Table.from_pylist(table_rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def add_line_numbers(sessions: list[dict]) -> list[dict]:
    return [
        {"line_no": line_no, **row} for line_no, row in enumerate(sessions, start=1)
    ]


def make_envelope(sessions=(), hits=()) -> str:
    """Serialize sessions and hits as a JSON envelope. Each record is a dict or a session ID."""

    def to_records(items):
        return [
            item if isinstance(item, dict) else {"session_id": item} for item in items
        ]

    return json.dumps({"sessions": to_records(sessions), "hits": to_records(hits)})


def make_inbox_rows(bodies: dict[str, str | None]) -> list[dict]:
    """Build one inbox row per file, with arrival times one minute apart in input order."""
    return [
        {
            "file_name": name,
            "arrived_at": NEW_YEAR + timedelta(minutes=minute),
            "body": body,
        }
        for minute, (name, body) in enumerate(bodies.items())
    ]


def inbox(spark: SparkSession, bodies: dict[str, str | None]) -> DataFrame:
    return make_df(spark, schemas.INBOX_FILE_SCHEMA, make_inbox_rows(bodies))


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [
        (value is not None, type(value).__name__, value) for value in non_floats
    ], floats


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-14)
    return type(actual) is type(expected) and actual == expected


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    actual_rows = _to_sorted_rows(df.toArrow())
    expected_rows = _to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(scored: list[tuple[float, bool]]) -> float:
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    positives = [score for score, converted in scored if converted]
    negatives = [score for score, converted in scored if not converted]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_broadcast_join_keys(plan: str) -> set[str]:
    """Return the broadcast join keys, ignoring joins with the hot-key list as it is bounded."""
    joins = re.findall(r"Broadcast\w*Join (.*)", plan)
    return {keys for keys in joins if "_hot#" not in keys}


def count_json_parsers(plan: str) -> tuple[int, int]:
    """Count a plan's variant parsers and its `from_json` calls for typed envelopes or requests.

    Envelopes use a second variant parser to read the outer structure of bodies the first rejects.
    """
    from_json_calls = re.findall(r"from_json\(StructField\((?!seal)", plan)
    return plan.count("parseJson"), len(from_json_calls)
