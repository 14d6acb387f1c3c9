"""Detect session ids that would violate the primary key of the sessions table.

`incoming` has one row per incoming session, including the `file_order` columns that define the
load order. The last of those columns identifies the file. `stored` has one row per stored session.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.operators.components import connected_components
from clickyield.operators.frames import union_all
from clickyield.operators.joins import (
    lookup_join,
    estimate_size_bytes,
    broadcast_or_salted_join,
    with_already_stored,
)
from clickyield.operators.ranking import with_running_totals
from clickyield.scratch import materialize, new_scratch_path

CLAIMS_PER_TASK = 100_000


def find_conflicting_keys(
    incoming: DataFrame, stored: DataFrame, file_order: Sequence[str]
) -> DataFrame:
    """Return incoming ids that are already stored or duplicated, with their counts and first file."""
    # Columns after file_name only break ties between same-named files, so don't shuffle them again.
    sort_cols = file_order[: file_order.index("file_name") + 1]
    key_counts = (
        incoming.groupBy("session_id", *file_order)
        .count()
        .groupBy("session_id")
        .agg(
            F.sum("count").alias("offers"),
            F.count("*").alias("file_count"),
            F.min(F.struct(*sort_cols))["file_name"].alias("first_file"),
        )
    )
    flagged = with_already_stored(key_counts, stored, "session_id", keys=incoming)
    return flagged.filter("already_stored OR offers > 1")


def find_conflicting_files(
    incoming: DataFrame, stored: DataFrame, file_order: Sequence[str]
) -> DataFrame:
    """Return the files rejected for duplicate session ids when each is loaded atomically, in order.

    A rejected file stores nothing and cannot block later files, so a file's outcome can depend on
    an arbitrarily long chain of earlier files. Joins resolve most cases: files with internal
    duplicates or already stored ids are rejected, remaining files that are earliest for all their
    ids are accepted, and files sharing an id with those are rejected. Only files further along a
    chain need to be resolved sequentially.
    """
    file_col = file_order[-1]
    file_keys = materialize(incoming.groupBy(*file_order, "session_id").count())
    # Every lookup below has at most one row per (file, id) pair, so one estimate bounds them all.
    size = estimate_size_bytes(file_keys)
    incoming_ids = file_keys.select("session_id").distinct()
    stored_ids = broadcast_or_salted_join(
        stored.select("session_id"), incoming_ids, size, "session_id", "left_semi"
    )
    stored_conflicts = broadcast_or_salted_join(
        file_keys, stored_ids, size, "session_id", "left_semi"
    )
    invalid_files = materialize(
        file_keys.filter("count > 1")
        .unionByName(stored_conflicts)
        .select(file_col)
        .distinct()
    )

    candidate_keys = file_keys.join(invalid_files, file_col, "left_anti")
    duplicates = materialize(
        _find_cross_file_duplicates(candidate_keys, file_order, size)
    )
    is_earliest = F.col(file_col) == F.col("earliest")
    accepted_files = (
        duplicates.groupBy(file_col)
        .agg(F.every(is_earliest).alias("wins"))
        .filter("wins")
    )
    accepted_lookup = accepted_files.select(F.col(file_col).alias("earliest"))
    resolved_keys = broadcast_or_salted_join(
        duplicates, accepted_lookup, size, "earliest", "left_semi"
    )
    resolved_files = materialize(
        resolved_keys.groupBy(file_col).agg(F.every(is_earliest).alias("wins"))
    )

    unresolved_keys = duplicates.join(resolved_files, file_col, "left_anti")
    rejected_files = resolved_files.filter("NOT wins").select(file_col)
    return union_all(
        [
            invalid_files,
            rejected_files,
            *_resolve_conflict_chains(unresolved_keys, file_order),
        ]
    )


def _find_cross_file_duplicates(
    file_keys: DataFrame, file_order: Sequence[str], size: int
) -> DataFrame:
    """Return the rows whose id occurs in multiple files, each with the `earliest` of those files."""
    file_col = file_order[-1]
    earliest_files = (
        file_keys.groupBy("session_id")
        .agg(
            F.min(F.struct(*file_order))[file_col].alias("earliest"),
            F.count("*").alias("rivals"),
        )
        .filter("rivals > 1")
    )
    duplicates = broadcast_or_salted_join(file_keys, earliest_files, size, "session_id")
    return duplicates.select(*file_order, "session_id", "earliest")


def _resolve_conflict_chains(
    file_keys: DataFrame, file_order: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield rejected files, resolving connected components in parallel and large ones in batches.

    Batches are written once and read sequentially. The only state carried between them is the
    accepted ids that also occur in a later batch, so the work stays linear in the input rows.
    """
    file_col = file_order[-1]
    total_rows = file_keys.count()
    if total_rows <= CLAIMS_PER_TASK:
        single_partition = file_keys.withColumn("is_taken", F.lit(False)).repartition(1)
        yield _resolve_batch_conflicts(single_partition, file_order)
        return
    scratch_path = new_scratch_path(file_keys.sparkSession, "stretches")
    _assign_file_batches(file_keys, file_order).write.partitionBy("stretch").parquet(
        scratch_path
    )
    batches = file_keys.sparkSession.read.parquet(scratch_path)
    accepted_ids = batches.select("session_id", "last_stretch").limit(0)
    for batch_id, batch_size in sorted(batches.groupBy("stretch").count().collect()):
        batch = batches.filter(F.col("stretch") == batch_id)
        accepted_flags = accepted_ids.select(
            "session_id", F.lit(True).alias("is_taken")
        )
        num_partitions = batch_size // CLAIMS_PER_TASK + 1
        partitioned = batch.join(accepted_flags, "session_id", "left").repartition(
            num_partitions, "group"
        )
        rejected_files = materialize(_resolve_batch_conflicts(partitioned, file_order))
        newly_accepted = batch.join(rejected_files, file_col, "left_anti").select(
            *accepted_ids.columns
        )
        accepted_ids = materialize(
            accepted_ids.union(newly_accepted).filter(F.col("last_stretch") > batch_id)
        )
        yield rejected_files


def _assign_file_batches(file_keys: DataFrame, file_order: Sequence[str]) -> DataFrame:
    """Add each row's connected component (`group`), batch (`stretch`) and its id's last batch."""
    file_col = file_order[-1]
    node = F.xxhash64(file_col).alias("node")
    edges = file_keys.select(
        node, F.xxhash64("earliest").alias("other"), F.lit(0).alias("label")
    )
    components = connected_components(edges).select("node", "root")
    files = (
        file_keys.groupBy(*file_order, node)
        .agg(F.count("*").alias("claims"))
        .join(components, "node", "left")
        .withColumn("group", F.coalesce("root", "node"))
    )
    batch_id = F.floor(F.col("claims_before") / CLAIMS_PER_TASK).alias("stretch")
    file_batches = with_running_totals(files, file_order, ["claims"], ["group"]).select(
        file_col, "group", batch_id
    )
    batched_keys = lookup_join(file_keys.drop("earliest"), file_batches, file_col)
    last_batches = batched_keys.groupBy("session_id").agg(
        F.max("stretch").alias("last_stretch")
    )
    return lookup_join(batched_keys, last_batches, "session_id").hint(
        "rebalance", "stretch"
    )


def _resolve_batch_conflicts(
    partitioned: DataFrame, file_order: Sequence[str]
) -> DataFrame:
    """Return files with an id accepted in a prior batch (`is_taken`) or earlier in this one."""

    def resolve_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in record_batches for row in zip(*batch.to_pydict().values())
        )
        accepted_ids, rejected_files = set(), []
        for file_id, file_rows in groupby(rows, key=itemgetter(0)):
            _, session_ids, accepted_flags = zip(*file_rows)
            if any(accepted_flags) or not accepted_ids.isdisjoint(session_ids):
                rejected_files.append(file_id)
            else:
                accepted_ids.update(session_ids)
        yield pa.record_batch({"file": pa.array(rejected_files, pa.string())})

    file_col = file_order[-1]
    sorted_keys = partitioned.sortWithinPartitions(*file_order).select(
        file_col, "session_id", "is_taken"
    )
    return sorted_keys.mapInArrow(resolve_partition, "file string").toDF(file_col)
