"""Deduplication, null profiling and referential integrity checks for hits and sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.functions.numbers import percent_to_two_places
from clickyield.operators.frames import explode_rows
from clickyield.operators.joins import exclude_stored_rows, can_broadcast, lookup_join
from clickyield.operators.ranking import SortOrder
from clickyield.scratch import materialize


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Keep the first row per key by `order`, with all columns intact. Null keys compare equal.

    Spark also applies the one-row-per-key limit before the shuffle, so a hot key shuffles only
    one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def deduplicate_sessions(sessions: DataFrame, order: SortOrder) -> DataFrame:
    """Keep the first row for each non-null session ID, giving one row per visit."""
    return deduplicate_by_key(
        sessions.filter("session_id IS NOT NULL"), ["session_id"], order
    )


def deduplicate_sessions_low_shuffle(
    sessions: DataFrame, order: SortOrder
) -> DataFrame:
    """Deduplicate like `deduplicate_sessions`, shuffling less. The input should be cheap to rescan.

    Candidate duplicates are found from ID hashes alone. There are usually few enough to broadcast,
    so all other rows skip the shuffle. Hash collisions are resolved by deduplicating on the full ID.
    """
    valid_sessions = sessions.filter("session_id IS NOT NULL")
    id_hash = F.xxhash64("session_id")
    hash_counts = valid_sessions.groupBy(id_hash.alias("_repeated")).count()
    duplicate_hashes = materialize(
        hash_counts.filter(F.col("count") > 1).select("_repeated")
    )
    if not can_broadcast(duplicate_hashes):
        return deduplicate_sessions(sessions, order)
    unique_sessions, duplicate_candidates = (
        valid_sessions.join(
            F.broadcast(duplicate_hashes), id_hash == F.col("_repeated"), how
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_sessions.unionByName(
        deduplicate_sessions(duplicate_candidates, order)
    )


def get_new_visits(
    sessions: DataFrame, order: SortOrder, existing: DataFrame
) -> DataFrame:
    """Deduplicate materialized incoming sessions and exclude IDs already in `existing`."""
    return exclude_stored_rows(
        deduplicate_sessions(sessions, order), existing, "session_id", keys=sessions
    )


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of duplicates on `key`. All null keys count as one key."""
    row_count = F.col("count")

    def sum_or_zero(column):
        return F.coalesce(F.sum(column), F.lit(0))

    return (
        df.groupBy(key)
        .count()
        .agg(
            sum_or_zero(row_count).alias("total_rows"),
            sum_or_zero(row_count - 1).alias("duplicate_rows"),
            F.count_if(row_count > 1).alias("repeated_ids"),
            sum_or_zero(F.when(F.col(key).isNull(), row_count)).alias("null_id_rows"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, row count and null count in a single pass."""
    counts = df.agg(
        F.count("*").alias("_rows"), *(F.count(name).alias(name) for name in df.columns)
    )
    return counts.select(
        explode_rows(
            {
                "column_name": F.lit(name),
                "column_no": F.lit(position),
                "column_type": F.lit(dtype),
                "row_count": F.col("_rows"),
                "null_count": F.col("_rows") - F.col(name),
            }
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Report columns whose null percentage, rounded to two decimal places, is above zero."""
    null_pct = percent_to_two_places(F.col("null_count"), F.col("row_count"))
    return (
        profile_columns(df)
        .select("column_name", "null_count", null_pct.alias("null_pct"))
        .filter("null_pct > 0")
    )


def _find_orphan_session_ids(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find session IDs in `hits` but not `sessions`, using one aggregation over both key columns."""
    referenced = hits.select("session_id", F.lit(False).alias("exists"))
    existing = sessions.select("session_id", F.lit(True).alias("exists"))
    ids = (
        referenced.union(existing)
        .groupBy("session_id")
        .agg(F.bool_or("exists").alias("exists"))
    )
    return ids.filter(~F.col("exists")).select("session_id")


def find_orphan_hits(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return hits whose non-null session ID has no match in `sessions`.

    Orphan IDs are found from the key columns alone. There are usually few enough to broadcast, so
    the wide hit rows are filtered without a shuffle.
    """
    hits_with_id = hits.filter("session_id IS NOT NULL")
    return lookup_join(
        hits_with_id,
        _find_orphan_session_ids(hits_with_id, sessions),
        "session_id",
        "left_semi",
    )


def drop_orphan_hits(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep only hits with a matching session, using the same strategy as `find_orphan_hits`."""
    hits_with_id = hits.filter("session_id IS NOT NULL")
    return lookup_join(
        hits_with_id,
        _find_orphan_session_ids(hits_with_id, sessions),
        "session_id",
        "left_anti",
    )
