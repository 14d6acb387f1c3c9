"""Intermediate tables written to shared cluster storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickyield.filesystem import ManagedFolder

# A row can contain an entire file, so use small row groups to limit per-task memory usage.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.page.size.row.check.min": 4,
}
_FAST_ZSTD_OPTIONS = {"parquet.compression.codec.zstd.level": 1}

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickyield-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing so iterative MLlib solvers can truncate their lineage."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    folder = ManagedFolder(spark, f"{get_checkpoint_dir(spark)}/clickyield", label)
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit.

    DataFrames built inside the block may depend on those folders, so consume them before exiting.
    """
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back with `spark`.

    This truncates the lineage and snapshots the rows. Later reads benefit from column pruning, and
    the optimizer gets accurate size statistics. `compression` overrides the session's Parquet codec.
    """
    spark = spark or df.sparkSession
    location = new_scratch_path(spark, "table")
    writer = df.write.options(**_SMALL_ROW_GROUP_OPTIONS, **_FAST_ZSTD_OPTIONS)
    writer.parquet(location, compression=compression)
    return spark.read.schema(df.schema).parquet(location)
