"""Approximate aggregations for exploring very large tables. They shuffle sketches instead of rows."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.frames import explode_rows
from clickyield.operators.metrics import compute_auc_from_ranks, count_classes_by_score
from clickyield.scratch import materialize
from clickyield.session import get_shuffle_partitions

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
DISTINCT_REGISTER_BITS = 15
# The rank error of a KLL sketch of this size rarely exceeds 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILE_ACCURACY = 10_000
ROC_BINS = 256
MERGE_FAN_IN = 32


def _aggregate_sketches(
    df: DataFrame, by: Sequence[str], build_agg: Column, merge_agg: Column
) -> DataFrame:
    """Return each group's row count (`rows`) and merged `sketch`, using tree aggregation.

    Input partitions are assigned to shards, one per shuffle partition, and `build_agg` sketches
    each shard. `merge_agg` then merges the sketches `MERGE_FAN_IN` at a time, so a larger cluster
    adds tree levels without increasing the number of sketches per task.
    """
    num_shards = get_shuffle_partitions(df.sparkSession)
    sharded = df.withColumn("shard", F.spark_partition_id() % num_shards)
    sketches = sharded.groupBy(*by, "shard").agg(
        F.count("*").alias("rows"), build_agg.alias("sketch")
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / MERGE_FAN_IN)
        grouped = sketches.groupBy(*by, (F.col("shard") % num_shards).alias("shard"))
        sketches = grouped.agg(F.sum("rows").alias("rows"), merge_agg.alias("sketch"))
    return sketches.drop("shard")


def approx_distinct_by(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return exact `rows` and an approximate `distinct` count of `value_col` per non-null group."""
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    value_hash = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    merged = _aggregate_sketches(
        df.filter(F.col(group_col).isNotNull()).select(
            group_col, value_hash.alias("item")
        ),
        [group_col],
        F.hll_sketch_agg("item", DISTINCT_REGISTER_BITS),
        F.hll_union_agg("sketch"),
    )
    return merged.select(
        group_col, "rows", F.hll_sketch_estimate("sketch").alias("distinct")
    )


def approx_frequent_values(
    df: DataFrame, value_col: str, one_in: int = 1_000
) -> DataFrame:
    """Return the values found in at least 1 / `one_in` of the non-null rows, with `approx_rows`.

    There are no false negatives. The count error is less than a quarter of that threshold, and no
    value with a frequency below half the threshold is returned.
    """
    # A frequent-items sketch that tracks m values has a count error of at most 3.5 / m of the rows.
    max_items_tracked = 16 * one_in
    merged = _aggregate_sketches(
        df.select(F.col(value_col).alias("value")).filter("value IS NOT NULL"),
        [],
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
    )
    return (
        merged.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
        )
        .filter(F.col("count") >= F.col("rows") * (0.75 / one_in))
        .select(F.col("item").alias(value_col), F.col("count").alias("approx_rows"))
    )


def approx_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate percentile `value` per group and `pct`, with the group's exact `rows`.

    Each `value` occurs in the input. `value_col` must hold integers; rows where it is null are
    excluded.
    """
    non_null_df = df.select(group_col, F.col(value_col).alias("item")).filter(
        "item IS NOT NULL"
    )
    merged = _aggregate_sketches(
        non_null_df,
        [group_col],
        F.kll_sketch_agg_bigint("item", QUANTILE_SKETCH_SIZE),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE),
    )
    probabilities = F.lit([pct / 100 for pct in percentiles])
    return merged.withColumn(
        "values", F.kll_sketch_get_quantile_bigint("sketch", probabilities)
    ).select(
        group_col,
        explode_rows(
            {"pct": F.lit(pct), "rows": F.col("rows"), "value": F.get("values", index)}
            for index, pct in enumerate(percentiles)
        ),
    )


def compute_binned_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Approximate `metrics.compute_roc_auc` to within 0.003 without sorting the scores.

    Bin edges are quantiles of the positive-class scores, and each quantile value gets its own bin.
    Heavily tied scores are therefore counted exactly, and every other bin holds too few positives
    for the order within it to matter.
    """
    scores = materialize(
        scored_df.select(F.col("score").cast("double"), "converted").dropna()
    )
    probabilities = [i / ROC_BINS for i in range(ROC_BINS + 1)]
    quantiles = scores.filter("converted").approxQuantile(
        "score", probabilities, 1 / QUANTILE_ACCURACY
    ) or [0.0]
    edges = {
        -math.inf,
        *quantiles,
        *(math.nextafter(q, math.inf) for q in quantiles),
        math.inf,
    }
    # Adding zero normalizes -0.0 to 0.0; Bucketizer's binary search would treat them as distinct.
    bucketizer = Bucketizer(
        splits=sorted(edge + 0.0 for edge in edges), inputCol="raw", outputCol="score"
    )
    binned = bucketizer.transform(
        scores.select((F.col("score") + 0.0).alias("raw"), "converted")
    )
    lower_bins_window = Window.orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1
    )
    negatives_before = F.coalesce(F.sum("negatives").over(lower_bins_window), F.lit(0))
    return compute_auc_from_ranks(
        count_classes_by_score(binned).withColumn("negatives_before", negatives_before)
    )
