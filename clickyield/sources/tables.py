"""Read Parquet tables named `<table>.parquet` from a folder, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield import filesystem, schemas
from clickyield.operators.frames import ensure_parallelism
from clickyield.terms import BusinessTerms

SCHEMAS = {
    "web_sessions": schemas.SESSION_EXPORT_SCHEMA,
    "web_hits": schemas.HIT_SCHEMA,
    "export_files": schemas.EXPORT_FILE_SCHEMA,
    "inbox_files": schemas.INBOX_FILE_SCHEMA,
    "score_requests": schemas.SCORE_REQUEST_SCHEMA,
    "business_terms": schemas.BUSINESS_TERM_SCHEMA,
}


def table_location(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def has_table(spark: SparkSession, folder: str, table: str) -> bool:
    return filesystem.exists(spark, table_location(folder, table))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table, partitioning it across all cores if it has a `body` column to parse."""
    df = spark.read.schema(SCHEMAS[table]).parquet(table_location(folder, table))
    return ensure_parallelism(df, df.columns[0]) if "body" in df.columns else df


def read_table_with_positions(
    spark: SparkSession, folder: str, table: str
) -> DataFrame:
    """Read a table, adding each row's `file_path` and 1-based `record_no` within that file."""
    return read_table(spark, folder, table).select(
        "*",
        "_metadata.file_path",
        (F.col("_metadata.row_index") + 1).alias("record_no"),
    )


def read_terms(spark: SparkSession, folder: str) -> BusinessTerms:
    """Read the folder's `business_terms` table, falling back to the built-in defaults."""
    if not has_table(spark, folder, "business_terms"):
        return BusinessTerms()
    return BusinessTerms.from_table(read_table(spark, folder, "business_terms"))
