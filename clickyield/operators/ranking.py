"""Ranks and running totals that avoid sorting an entire group in one task.

Rows are split into ordered range buckets. Each bucket is summed independently, and a window over
the bucket totals (one row per bucket and group) gives each bucket's starting offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.joins import estimate_row_bytes, broadcast_or_salted_join
from clickyield.scratch import materialize

RANGE_BUCKET = "_slice"

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, order: SortOrder, value_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """For each column in `value_cols`, add `<name>_before` and `<name>_total`.

    These are its sums over the preceding rows and over all rows of the `by` group. `order` must be
    unique within a group.
    """
    return with_bucketed_running_totals(
        materialize_range_buckets(df, [*by, *order]), order, value_cols, by
    )


def materialize_range_buckets(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a `RANGE_BUCKET` id increasing with `order`, materialized because bounds are sampled."""
    return materialize(
        df.repartitionByRange(*order).withColumn(RANGE_BUCKET, F.spark_partition_id())
    )


def with_bucketed_running_totals(
    bucketed: DataFrame,
    order: SortOrder,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Like `with_running_totals`, but use an existing `RANGE_BUCKET` id increasing with `order`."""
    # A struct key makes the join null-safe on group values and lets it share the window's shuffle.
    rows = bucketed.withColumn("_cell", F.struct(*by, RANGE_BUCKET))
    group_window = Window.partitionBy(*(f"_cell.{name}" for name in by)).orderBy(
        f"_cell.{RANGE_BUCKET}"
    )
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_window = Window.partitionBy("_cell").orderBy(*order)

    def sum_preceding(name: str, window) -> Column:
        total = F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    offsets = (
        rows.groupBy("_cell")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            "_cell",
            *(
                sum_preceding(name, group_window).alias(f"{name}_before")
                for name in value_cols
            ),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before") + sum_preceding(name, bucket_window)
        for name in value_cols
    }
    # Without the hint, Spark may broadcast well-compressed rows to the one task holding the offsets.
    return (
        rows.join(offsets.hint("shuffle_hash"), "_cell")
        .withColumns(prefix_sums)
        .drop("_cell", RANGE_BUCKET)
    )


def with_row_index(
    df: DataFrame, index_col: str, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index within each `by` group, sorted by `order`."""
    indexed = with_running_totals(df.withColumn("_one", F.lit(1)), order, ["_one"], by)
    return indexed.withColumnRenamed("_one_before", index_col).drop(
        "_one", "_one_total"
    )


def top_n_by_visits(counts: DataFrame, dimension: str, limit: int) -> DataFrame:
    """Return the top rows by `visits`, ranked from 1 in `place`. Ties go to the smaller value."""
    order = (F.desc("visits"), F.asc(dimension))
    other_cols = [name for name in counts.columns if name != dimension]
    rank = F.row_number().over(Window.orderBy(*order))
    return (
        counts.orderBy(*order)
        .limit(limit)
        .select(dimension, rank.alias("place"), *other_cols)
    )


def assign_record_ids(
    records: DataFrame, file_order: Sequence[str], after: int
) -> tuple[DataFrame, int]:
    """Add an `id` above `after`, ordered by `file_order` and `record_no`. Also return the last id.

    The last column of `file_order` identifies the file. Only one row per file is sorted; a record's
    id is its file's offset plus its `record_no`, so ids have gaps only where record numbers do.
    """
    file_col = file_order[-1]
    record_counts = records.groupBy(*file_order).agg(
        F.max("record_no").alias("records")
    )
    bucketed = materialize_range_buckets(record_counts, file_order)
    total_records, size_bytes = bucketed.agg(
        F.sum("records"), F.sum(estimate_row_bytes(bucketed))
    ).first()
    offsets = with_bucketed_running_totals(bucketed, file_order, ["records"])
    joined = broadcast_or_salted_join(
        records, offsets.select(file_col, "records_before"), size_bytes or 0, file_col
    )
    record_id = F.col("records_before") + F.col("record_no") + after
    return joined.withColumn("id", record_id).drop("records_before"), after + (
        total_records or 0
    )
