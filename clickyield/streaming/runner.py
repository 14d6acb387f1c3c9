"""Structured Streaming file readers and exactly-once micro-batch sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from clickyield.scratch import materialize, scratch_scope
from clickyield.session import get_shuffle_partitions
from clickyield.store.table_set import Draft, TableSet

BATCH_BYTES_PER_PARTITION = 256 * 1024 * 1024

_UNLIMITED_FILE_AGE = "100000d"

# State never expires, so keep it on disk rather than on the heap. Cluster config takes precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch, sized to fully utilize the cluster."""
    return BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, bytes_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader. Without a byte limit, each batch reads all new files.

    By default Spark silently ignores files more than a week older than the newest one it has seen,
    which can easily affect a restored or moved backfill. This reader disables that age limit.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or a growing directory without copying it, oldest file first."""
    parent, _, name = location.rstrip("/").rpartition("/")
    reader = create_file_stream_reader(
        spark, schema, bytes_per_batch or get_max_batch_bytes(spark)
    )
    # The file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config when it starts."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    stateful: bool = True,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

    The query stops after processing all available data, unless `trigger_interval` is set
    (e.g. "1 minute"). If `stateful`, each batch is materialized first, so it is computed only once
    and its state is committed even if `process_batch` never reads it. Stateless batches are read
    directly from the source.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(
                materialize(batch_df, spark) if stateful else batch_df, batch_id
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with _use_state_store_defaults(spark):
        return writer.foreachBatch(on_batch).trigger(**trigger).start()


def start_exactly_once_sink(
    stream_df: DataFrame,
    location: str,
    write_batch: Callable[[Draft, DataFrame], object],
    trigger_interval: str | None = None,
    stateful: bool = True,
) -> StreamingQuery:
    """Write each micro-batch exactly once to the tables at `location`, using `write_batch`.

    The batch ID is committed with the rows, so a batch replayed after a restart is detected and
    skipped. The checkpoint is stored alongside the tables because the two must stay in sync.
    """
    tables = TableSet(stream_df.sparkSession, location)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = tables.snapshot().marks.get("batch_no", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint at {location} is older than the tables beside it"
            )
        if batch_id > last_committed_id:
            with tables.change() as draft:
                write_batch(draft, batch_df)
                draft.marks["batch_no"] = batch_id

    return start_foreach_batch(
        stream_df, f"{location}/_checkpoint", commit_batch, trigger_interval, stateful
    )
