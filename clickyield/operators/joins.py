"""Joins that handle data skew, such as a bot session that accounts for much of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from clickyield.scratch import materialize
from clickyield.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_BYTES_PER_VALUE = 32


def estimate_row_bytes(df: DataFrame) -> Column:
    """Conservatively estimate a row's size in a hash table. Arrays must hold fixed-size values."""
    row_bytes = F.lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += (
                F.coalesce(F.array_size(field.name), F.lit(0)) * _BYTES_PER_VALUE
            )
    return row_bytes


def estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def can_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` with unique keys, choosing the strategy by its estimated size.

    `how` is inner, left, left_semi or left_anti.
    """
    lookup = materialize(lookup)
    return broadcast_or_salted_join(rows, lookup, estimate_size_bytes(lookup), key, how)


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    size: int,
    key: str,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Broadcast `lookup` if its upper bound of `size` bytes fits the limit, else use a salted join.

    Pass `keys` for hot key detection if it has the same keys as `rows` and is cheaper to read.
    """
    if size <= BROADCAST_LIMIT_BYTES:
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how, keys)


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys (`_hot`) larger than half an average partition, with salt counts (`_salts`).

    Their number is less than twice the shuffle partition count, regardless of table size.
    """
    skew_threshold = rows.count() // (2 * get_shuffle_partitions(rows.sparkSession)) + 1
    hot_keys = (
        rows.groupBy(F.col(key).alias("_hot"))
        .count()
        .filter(F.col("count") > skew_threshold)
    )
    return hot_keys.select(
        "_hot", F.ceil(F.col("count") / skew_threshold).cast("int").alias("_salts")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt.

    The salt is derived from the input partition id, so it spreads even identical rows and is
    stable across task retries. Hot keys are detected in `keys` if given, otherwise in `rows`.
    """
    hot_keys = F.broadcast(_find_hot_keys(rows if keys is None else keys, key))
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot")), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_rows = with_salt(rows, F.spark_partition_id() % num_salts)
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run a left_semi or left_anti join using null-safe key equality."""
    right_keys = right.select(*(F.col(name).alias(f"_wanted_{name}") for name in key))
    join_condition = [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in key]
    return left.join(right_keys, join_condition, how)


def with_already_stored(
    rows: DataFrame, stored: DataFrame, key: str, keys: DataFrame
) -> DataFrame:
    """Add `already_stored` to deduplicated `rows`: whether the key is in the much larger `stored`.

    `keys` must include every key in `rows` and be cheap to read twice. If small enough, it is
    broadcast to filter the stored keys, so a small delivery never shuffles the stored table.
    """
    incoming_keys = keys.select(key)
    stored_keys = stored.select(key)
    use_broadcast = estimate_size_bytes(incoming_keys) <= BROADCAST_LIMIT_BYTES
    if use_broadcast:
        stored_keys = stored_keys.join(F.broadcast(incoming_keys), key, "left_semi")
    stored_flags = stored_keys.distinct().withColumn("already_stored", F.lit(True))
    flagged = rows.join(
        F.broadcast(stored_flags) if use_broadcast else stored_flags, key, "left"
    )
    return flagged.fillna({"already_stored": False})


def exclude_stored_rows(
    rows: DataFrame, stored: DataFrame, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key is not in `stored`, as flagged by `with_already_stored`.

    This deliberately avoids an anti join. The optimizer would push it below the upstream
    deduplication, sending all duplicates of a key to a single task.
    """
    flagged = with_already_stored(rows, stored, key, rows if keys is None else keys)
    return flagged.filter("NOT already_stored").drop("already_stored")
