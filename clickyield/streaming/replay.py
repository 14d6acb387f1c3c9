"""Backfill a streaming job by replaying a stored table in its original order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyield import filesystem
from clickyield.operators.joins import estimate_size_bytes
from clickyield.scratch import new_scratch_path
from clickyield.streaming.runner import get_max_batch_bytes, create_file_stream_reader


def replay_in_order(
    df: DataFrame,
    order_col: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int | None = None,
) -> None:
    """Replay `df` in ascending ranges of the numeric `order_col`, one micro-batch per range.

    A table's files do not reflect its row order, so the rows are rewritten by range in one pass
    without a shuffle. `start_query` is called for each batch and resumes from its checkpoint.
    Rows with equal `order_col` values share a batch. `deliveries` is the number of batches, and
    defaults to as many as are needed to keep each within `get_max_batch_bytes`.
    """
    spark = df.sparkSession
    deliveries = deliveries or estimate_size_bytes(df) // get_max_batch_bytes(spark) + 1
    replay_dir = new_scratch_path(spark, "replay")
    with_position = df.withColumn("_position", order_col.cast("double"))
    probabilities = [i / deliveries for i in range(1, deliveries + 1)]
    bounds = with_position.approxQuantile("_position", probabilities, 0.1 / deliveries)[
        :-1
    ]
    exceeded_bounds = F.filter(
        F.lit(bounds).cast("array<double>"), lambda bound: F.col("_position") > bound
    )
    with_batch_id = with_position.withColumn("delivery", F.size(exceeded_bounds)).drop(
        "_position"
    )
    with_batch_id.write.partitionBy("delivery").parquet(f"{replay_dir}/waiting")

    filesystem.make_folder(spark, f"{replay_dir}/delivered")
    reader = create_file_stream_reader(spark, df.schema, None).option(
        "recursiveFileLookup", True
    )
    stream = reader.parquet(f"{replay_dir}/delivered")
    for batch_id in range(deliveries):
        staging_dir = f"{replay_dir}/waiting/delivery={batch_id}"
        if filesystem.exists(spark, staging_dir):
            filesystem.rename(spark, staging_dir, f"{replay_dir}/delivered/{batch_id}")
            start_query(stream).awaitTermination()
