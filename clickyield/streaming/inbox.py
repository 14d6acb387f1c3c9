"""Streaming ingestion of JSON envelopes into the store."""

from contextlib import AbstractContextManager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyield.operators.cleaning import deduplicate_by_key
from clickyield.scratch import materialize, scratch_scope
from clickyield.sources.envelopes import SUFFIX, file_id
from clickyield.sources.folders import LISTING_SCHEMA, list_files, read_files
from clickyield.store.inbox_load import INBOX_LOG, load_envelopes
from clickyield.store.traffic_store import Store
from clickyield.streaming.runner import (
    get_max_batch_bytes,
    create_file_stream_reader,
    start_foreach_batch,
)

SWEEP_SECONDS = 300

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_envelope_stream(
    spark: SparkSession, inbox_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Read the `.json` files arriving in `inbox_dir` as a stream of (file_name, arrived_at, body).

    If `archive_dir` is set, Spark moves each file there some time after its batch. Spark's file
    source skips empty files, names that start with `_` or `.`, and previously seen names;
    `watch_inbox` loads those too.
    """
    options = {"pathGlobFilter": f"*{SUFFIX}"}
    if archive_dir:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive_dir}
    reader = create_file_stream_reader(
        spark, _BINARY_FILE_SCHEMA, get_max_batch_bytes(spark)
    )
    files = reader.load(inbox_dir, "binaryFile", **options)
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("arrived_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def ingest_envelope_stream(
    files: DataFrame,
    store: Store,
    every: str | None = None,
    write_lock: AbstractContextManager = nullcontext(),
) -> StreamingQuery:
    """Load each micro-batch of files with `load_envelopes` while holding `write_lock`.

    Files are logged as consumed in the same commit as their rows, so reprocessing a batch after a
    restart is a no-op.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = deduplicate_by_key(
            batch_df.withColumn("copy_of", file_id()), ["copy_of"], ["arrived_at"]
        )
        with write_lock:
            load_envelopes(store, deduplicated_df.drop("copy_of"))

    checkpoint_dir = f"{store.create().location}/_checkpoint"
    return start_foreach_batch(files, checkpoint_dir, load_batch, every, stateful=False)


def watch_inbox(
    store: Store,
    inbox_dir: str,
    archive_dir: str | None = None,
    every: str | None = None,
) -> None:
    """Ingest an inbox until caught up, or indefinitely if the trigger interval `every` is set.

    Files skipped by the stream are loaded by a directory scan every few minutes and on completion.
    They stay in the inbox, and the store's log prevents them from being loaded twice.
    """
    write_lock = Lock()
    query = ingest_envelope_stream(
        read_envelope_stream(store.spark, inbox_dir, archive_dir),
        store,
        every,
        write_lock,
    )
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(SWEEP_SECONDS)
            # Skip the scan while the stream has a backlog, or it would all be ingested in one load.
            if terminated or not query.status["isDataAvailable"]:
                with write_lock, scratch_scope():
                    _load_missed_files(store, inbox_dir)
    finally:
        query.stop()


def _load_missed_files(store: Store, inbox_dir: str) -> None:
    inbox_files = list_files(store.spark, inbox_dir).filter(
        F.col("file_name").endswith(SUFFIX)
    )
    unlogged_files = materialize(
        inbox_files.join(
            store.tables.read(INBOX_LOG), LISTING_SCHEMA.names, "left_anti"
        )
    )
    if not unlogged_files.isEmpty():
        load_envelopes(store, read_files(unlogged_files, inbox_dir, SUFFIX))
