"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """key row score label fingerprint count words ids piece start length offset weight rule
kept counts found clean runs shingle item item_id similarity host path verdict _salt""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, length: int) -> str:
    """Generate sentences of synthetic words with no long repeated passages."""
    rng = random.Random(seed)
    syllables = "ta ne ri so lu mé ka pon der vis".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + ("." if n % 11 == 10 else "") for n in range(length)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and long texts, duplicate rows and IDs, and special characters."""
    normal_text = generate_text(1, 80)
    return [
        (1, normal_text),
        (1, normal_text),
        (1, generate_text(2, 60)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\v\f "),
        (5, "One"),
        (
            6,
            "ÀB İs\N{NO-BREAK SPACE}x \N{AUTOMOBILE} 東京\N{IDEOGRAPHIC SPACE} a\x00b \x1f\x85",
        ),
        (7, "same line\n\nsame line\r\nsame line\n \n \n#*$%&|<>"),
        (8, generate_text(3, 40_000)),
        (9, "again " * 300),
        (10, f"  {normal_text.upper()}\n"),
        (-5, generate_text(4, 50)),
        (2**63 - 1, generate_text(4, 50)),
        (None, normal_text),
        (None, generate_text(5, 70)),
        (None, None),
    ]


def documents(spark: SparkSession, doc_rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, doc_rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def write_corpus(
    output_dir: Path, doc_rows: list[tuple], labels=(), benchmark=()
) -> str:
    """Write the corpus tables as Parquet and return the directory path.

    `labels` rows are (doc_id, quality, toxic) and `benchmark` rows are (item_id, text).
    """
    int_type, str_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": int_type,
                "text": str_type,
                "lang": str_type,
                "source": str_type,
                "n_chars": int_type,
            },
            [
                (doc_id, text, None, "test", None if text is None else len(text))
                for doc_id, text in doc_rows
            ],
        ),
        "labels": (
            {"doc_id": int_type, "quality": pa.int32(), "toxic": pa.int32()},
            labels,
        ),
        "benchmark": ({"item_id": int_type, "text": str_type}, benchmark),
    }
    for name, (columns, rows) in tables.items():
        records = [dict(zip(columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).fetchall()


def compute_confusion_matrix(
    result_df: DataFrame, data_dir: str, label_col: str, prediction_col: str
) -> dict[tuple, int]:
    """Return the row count for each (label, prediction) pair."""
    labels_df = result_df.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    counts_df = (
        result_df.join(labels_df, "doc_id")
        .groupBy(label_col, F.col(prediction_col).cast("int"))
        .count()
    )
    zero_counts = {(actual, predicted): 0 for actual in (0, 1) for predicted in (0, 1)}
    return zero_counts | {
        (actual, predicted): count for actual, predicted, count in counts_df.collect()
    }
