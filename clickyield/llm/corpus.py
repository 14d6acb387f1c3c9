"""Corpus table readers and document key helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield import filesystem
from clickyield.sources.tables import table_location

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(table_location(corpus_dir, table_name))


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small for one split per core."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = filesystem.get_size_bytes(
        spark, table_location(corpus_dir, "documents")
    )
    if size_bytes < parallelism * _MIN_SPLIT_BYTES:
        return documents.repartition(parallelism, "doc_id")
    return documents


def document_key() -> Column:
    """Return a non-null `key` column that distinguishes different texts with the same `doc_id`."""
    # Stored keys have nullable fields. Match that type to avoid a cast and extra shuffle in joins.
    key = F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )
    return key.alias("key")


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Return `key` and all columns nested in `row` to avoid collisions. Expand with `row.*`."""
    return documents.select(document_key(), F.struct("*").alias("row"))
