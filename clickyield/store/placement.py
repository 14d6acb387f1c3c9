"""Partitioning strategies for sorted writes that are cheaper than a range shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.frames import union_all
from clickyield.operators.joins import can_broadcast
from clickyield.scratch import materialize
from clickyield.session import get_shuffle_partitions

# A range shuffle costs about four passes: two input scans, a shuffle write and a shuffle read.
MAX_PASSES = 4
# Without a shuffle, every task writes a file to every partition directory.
MAX_SUBFOLDERS = 32

_ID_RUN_LENGTH = 4096


def estimate_passes(
    source_df: DataFrame, file_order: Sequence[str], num_partition_dirs: int
) -> int | None:
    """Estimate the passes needed to limit each task to the row count of a shuffle partition.

    An input split of a compressed table can hold several times the rows of a shuffle partition,
    and sorting it would take proportionally more memory, so each pass processes only a subset.
    Returns None if a shuffle is preferable.
    """
    if num_partition_dirs > MAX_SUBFOLDERS:
        return None
    file_counts = materialize(
        source_df.groupBy(F.spark_partition_id().alias("task"), *file_order).count()
    )
    task_counts = file_counts.groupBy("task").agg(F.sum("count").alias("rows"))
    total_rows, max_task_rows = task_counts.agg(F.sum("rows"), F.max("rows")).first()
    if not total_rows:
        return None
    num_passes = math.ceil(
        max_task_rows * get_shuffle_partitions(source_df.sparkSession) / total_rows
    )
    # If there are too many files to broadcast their offsets, assigning ids shuffles the rows anyway.
    return (
        num_passes if num_passes <= MAX_PASSES and can_broadcast(file_counts) else None
    )


def split_into_passes(df: DataFrame, num_passes: int) -> DataFrame:
    """Split rows across `num_passes` times as many tasks, round-robin by `id` block, not by key."""
    pass_index = F.floor(F.col("id") / _ID_RUN_LENGTH) % num_passes
    return union_all(df.filter(pass_index == i) for i in range(num_passes))


def repartition_by_subfolder(
    df: DataFrame, source_df: DataFrame, partition_cols: Sequence[str], key: str
) -> DataFrame:
    """Repartition `df`, unique by `key`, into balanced tasks that each write to few directories.

    A range shuffle would evaluate `df` twice because of sampling. Instead, output partition sizes
    are estimated from `source_df`, the scan that `df` derives from. Their cumulative size is split
    into equal ranges, so small partitions share a task and large ones span several.
    """
    num_tasks = get_shuffle_partitions(df.sparkSession)
    partition_hash = F.xxhash64(*partition_cols)
    approx_size = F.approx_count_distinct(key).alias("_size")
    partition_sizes = (
        source_df.groupBy(partition_hash.alias("_folder"))
        .agg(approx_size)
        .filter("_size > 0")
    )
    offsets = partition_sizes.withColumns(
        {
            "_start": F.sum("_size").over(Window.orderBy("_folder")) - F.col("_size"),
            "_total": F.sum("_size").over(Window.partitionBy()),
        }
    )
    with_offsets = df.join(
        F.broadcast(offsets), partition_hash == F.col("_folder"), "left"
    )
    position = F.col("_start") + F.pmod(F.xxhash64(key), "_size")
    task_id = (position * num_tasks / F.col("_total")).cast("int").alias("_task")
    return (
        with_offsets.select(*df.columns, task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )
