"""Read and write tokenized documents, Huffman-encoded and sorted by ascending `doc_id`.

A token directory holds three Parquet tables, so Spark's commit protocol handles executor failures
and any file system that Spark supports can be used:

- `codebook`: `token_id`, its corpus-wide `count`, and its code length in `bits`.
- `documents`: one file per shard. Each row has `doc_id`, `n_tokens`, the encoded `payload`, its
  bit-offset `checkpoints`, its `shard`, and `shard_offset`, its token offset within that shard.
- `shards`: `shard` and `shard_start`, the number of tokens in all preceding shards. It is written
  last, so a directory without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickyield.llm.batches import (
    binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    iter_slices,
    sanitize_text,
)
from clickyield.llm.huffman import HuffmanCode, block_counts, limited_code_lengths
from clickyield.llm.tokens import TOKEN_ID_DTYPE, shared_encoder
from clickyield.operators.joins import lookup_join
from clickyield.scratch import materialize, new_scratch_path, scratch_scope
from clickyield.session import get_shuffle_partitions

MAX_CODE_BITS = 18
SHARD_TOKENS = 100_000_000

_ENCODED_SCHEMA = "payload binary, checkpoints array<bigint>"
_ENCODED_SLICE_BYTES = 256 * 1024
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 32 * 1024 * 1024,
}


def write_token_files(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    location: str,
    max_code_bits: int = MAX_CODE_BITS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text in full, append `end_id`, and write to the new directory `location`.

    Every row is written, including duplicates; null or empty text yields only `end_id`. Rows with a
    null `doc_id` sort last, and ties are broken by a hash of the token ids. Extra columns are
    ignored. Empty input produces a valid directory with no documents.

    Texts are tokenized once, and only their encoded form is shuffled.
    """
    spark = documents.sparkSession
    tokenized = _tokenize_and_count(documents, tokenizer_file, end_id)
    with scratch_scope():
        staging_path = new_scratch_path(spark, "coded")
        total_tokens = _stage_encoded_documents(
            tokenized, staging_path, f"{location}/codebook", max_code_bits
        )
        sort_keys = [F.asc_nulls_last("doc_id"), "content", "copy"]
        sorted_docs = (
            spark.read.parquet(staging_path)
            .repartitionByRange(
                max(get_shuffle_partitions(spark), total_tokens // shard_tokens),
                *sort_keys,
            )
            .sortWithinPartitions(*sort_keys)
            .select(
                "doc_id", "n_tokens", "coded.*", F.spark_partition_id().alias("shard")
            )
        )
        schema = sorted_docs.withColumn("shard_offset", F.col("n_tokens")).schema
        docs_with_offsets = sorted_docs.mapInArrow(_with_shard_offsets, schema)
        docs_with_offsets.write.options(**_UNCOMPRESSED_WRITE_OPTIONS).parquet(
            f"{location}/documents"
        )

    written_docs = spark.read.parquet(f"{location}/documents")
    shards = written_docs.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{location}/shards"
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Decode a token directory into `doc_id`, `start` (the global token offset) and `ids`.

    Filters on `doc_id` are pushed down to the scan, so only matching documents are decoded.
    """
    code = HuffmanCode(
        _index_by_token_id(spark.read.parquet(f"{location}/codebook"), "bits")
    )
    shards = spark.read.parquet(f"{location}/shards")
    return lookup_join(
        spark.read.parquet(f"{location}/documents"), shards, "shard"
    ).select(
        "doc_id",
        (F.col("shard_start") + F.col("shard_offset")).alias("start"),
        _decode_tokens(code).alias("ids"),
    )


def _tokenize_and_count(
    documents: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Return an `ids` row per document, in the narrowest dtype, and a token `counts` row per task."""
    get_encoder = shared_encoder(documents.sparkSession, tokenizer_file)
    schema = StructType.fromDDL(
        "doc_id bigint, n_tokens bigint, ids binary, counts array<bigint>"
    )
    arrow_schema = to_arrow_schema(schema)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in iter_slices(full_batch["text"])
        ):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
            downcast_ids = ids.astype(
                np.min_scalar_type(max(get_encoder().largest_id, end_id))
            )
            packed_ids = binary_array(downcast_ids, offsets * downcast_ids.itemsize)
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                packed_ids,
                [None] * len(batch),
            ]
            yield pa.record_batch(columns, schema=arrow_schema)
        yield pa.RecordBatch.from_pylist([{"counts": counts}], arrow_schema)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, schema)


def _stage_encoded_documents(
    tokenized: DataFrame, staging_path: str, codebook_path: str, max_code_bits: int
) -> int:
    """Sum the token counts, write the codebook and encoded documents, and return the token total."""
    with scratch_scope():
        materialized = materialize(tokenized, compression="zstd")
        partial_counts = materialized.select(
            F.posexplode("counts").alias("token_id", "count")
        )
        totals = (
            partial_counts.where("count > 0")
            .groupBy("token_id")
            .agg(F.sum("count").alias("count"))
        )
        counts = _index_by_token_id(totals, "count")
        code_lengths = limited_code_lengths(counts, max_code_bits)
        used_ids = np.flatnonzero(counts)
        codebook = pa.table(
            {
                "token_id": used_ids,
                "count": counts[used_ids],
                "bits": code_lengths[used_ids],
            }
        )
        tokenized.sparkSession.createDataFrame(codebook).coalesce(1).write.parquet(
            codebook_path
        )
        materialized.where("n_tokens IS NOT NULL").select(
            "doc_id",
            "n_tokens",
            F.xxhash64("ids").alias("content"),
            F.monotonically_increasing_id().alias("copy"),
            _encode_tokens(HuffmanCode(code_lengths)).alias("coded"),
        ).write.options(**_UNCOMPRESSED_WRITE_OPTIONS).parquet(staging_path)
    return int(counts.sum())


def _index_by_token_id(df: DataFrame, column: str) -> np.ndarray:
    """Collect `column` into an array indexed by token id. Expects one row per token id."""
    rows = df.select("token_id", column).toArrow()
    ids = rows["token_id"].to_numpy()
    values = np.zeros(ids.max(initial=0) + 1, np.int64)
    values[ids] = rows[column].to_numpy()
    return values


def _encode_tokens(code: HuffmanCode) -> Column:
    def encode_slice(ids: pa.Array, n_tokens: pa.Array) -> pa.Array:
        (data, _), sizes = to_bytes_and_offsets(ids), n_tokens.to_numpy()
        bytes_per_token = len(data) // sizes.sum()
        payload, byte_offsets, checkpoints = code.encode(
            data.view(f"u{bytes_per_token}"), sizes
        )
        doc_checkpoints = pa.ListArray.from_arrays(
            sizes_to_offsets(block_counts(sizes)), checkpoints
        )
        fields = [binary_array(payload, byte_offsets), doc_checkpoints]
        return pa.StructArray.from_arrays(fields, ["payload", "checkpoints"])

    def encode(ids: pa.Array, n_tokens: pa.Array) -> pa.Array:
        slices = iter_slices(ids, _ENCODED_SLICE_BYTES)
        return pa.concat_arrays(
            [encode_slice(ids[row_slice], n_tokens[row_slice]) for row_slice in slices]
        )

    return F.arrow_udf(encode, _ENCODED_SCHEMA)("ids", "n_tokens")


def _decode_tokens(code: HuffmanCode) -> Column:
    def decode_slice(
        payload: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array
    ) -> pa.Array:
        sizes = n_tokens.to_numpy()
        ids = code.decode(
            *to_bytes_and_offsets(payload), checkpoints.flatten().to_numpy(), sizes
        )
        return binary_array(
            ids.astype(TOKEN_ID_DTYPE, copy=False),
            sizes_to_offsets(sizes) * TOKEN_ID_DTYPE.itemsize,
        )

    def decode(
        payload: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array
    ) -> pa.Array:
        columns = (payload, checkpoints, n_tokens)
        chunks = [
            decode_slice(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(payload)
        ]
        return pa.concat_arrays(chunks)

    return F.arrow_udf(decode, "binary")("payload", "checkpoints", "n_tokens")


def _with_shard_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in batches:
        offsets = base_offset + sizes_to_offsets(batch["n_tokens"].to_numpy())
        base_offset = offsets[-1]
        yield batch.append_column("shard_offset", pa.array(offsets[:-1]))
