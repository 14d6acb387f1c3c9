"""Exact, deterministic samples and splits of visits.

Randomness comes from hashing the session id with the seed, so the same visits are selected
regardless of row order, cluster size or task retries. Each operation also includes its purpose in
the hash, which keeps a sample independent of any subsequent split.

These operators read their input more than once, so pass a materialized DataFrame.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.numbers import percent
from clickyield.operators.ranking import RANGE_BUCKET, with_bucketed_running_totals
from clickyield.scratch import materialize
from clickyield.session import get_shuffle_partitions

SEED = 42
TEST_FRACTION = Fraction(1, 5)

_AHEAD, _SIZE = "_one_before", "_one_total"


def _sampling_hash(seed: int, purpose: str) -> Column:
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), "session_id")


def _shuffle_within_strata(
    visits: DataFrame,
    strata: Sequence[str],
    seed: int,
    purpose: str,
    fraction: float = 1.0,
) -> DataFrame:
    """Order each stratum randomly, adding a zero-based index (`_AHEAD`) and stratum size (`_SIZE`).

    The leading bits of the hash split even a heavily skewed stratum into equal buckets. More bits
    are used if the input covers only the lowest `fraction` of the hash range.
    """
    bucket_bits = math.ceil(
        4 * get_shuffle_partitions(visits.sparkSession) / fraction
    ).bit_length()
    bucketed = visits.withColumn("_lot", _sampling_hash(seed, purpose)).withColumns(
        {RANGE_BUCKET: F.shiftright("_lot", 64 - bucket_bits), "_one": F.lit(1)}
    )
    indexed = with_bucketed_running_totals(
        bucketed, ["_lot", "session_id"], ["_one"], strata
    )
    return indexed.drop("_lot", "_one")


def sample_exact(
    visits: DataFrame, sample_size: int, seed: int = SEED, total_rows: int | None = None
) -> DataFrame:
    """Uniformly sample `sample_size` visits by lowest hash, or return all if there are fewer.

    Large inputs are prefiltered to slightly more rows than needed. That filter is pushed down to
    the underlying scans, so `visits` need not be materialized if `total_rows` is given.
    """
    total_rows = visits.count() if total_rows is None else total_rows
    if total_rows <= sample_size:
        return visits
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / total_rows
    while True:
        max_hash = min(int((fraction - 0.5) * 2**64), 2**63 - 1)
        candidates = materialize(
            visits.filter(_sampling_hash(seed, "sample") <= max_hash)
        )
        if fraction >= 1 or candidates.count() >= sample_size:
            shuffled = _shuffle_within_strata(
                candidates, (), seed, "sample", min(fraction, 1)
            )
            return shuffled.filter(F.col(_AHEAD) < sample_size).drop(_AHEAD, _SIZE)
        fraction *= 2


def with_holdout(
    visits: DataFrame, label: str, fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a stratified `is_test` flag for `fraction` of each class, rounded to the nearest visit."""
    is_test = (2 * F.col(_AHEAD) + 1) * fraction.denominator <= 2 * F.col(
        _SIZE
    ) * fraction.numerator
    shuffled = _shuffle_within_strata(visits, [label], seed, "holdout")
    return shuffled.withColumn("is_test", is_test).drop(_AHEAD, _SIZE)


def with_folds(
    visits: DataFrame, label: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a stratified `fold_no` from 1 to `num_folds`. Any remainder goes to the first folds."""
    fold = (F.col(_AHEAD) % num_folds + 1).cast("int")
    shuffled = _shuffle_within_strata(visits, [label], seed, "folds")
    return shuffled.withColumn("fold_no", fold).drop(_AHEAD, _SIZE)


def estimate_conversion_rates(
    visits: DataFrame,
    dimension: str,
    fraction: Fraction = Fraction(1, 10),
    seed: int = SEED,
    label: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Estimate each value's conversion rate from a sample of at least `fraction` of its visits.

    `label` adds `converted` to the sampled visits. Omit it if they already have that column.
    """
    is_sampled = (
        F.col(_AHEAD) * fraction.denominator < F.col(_SIZE) * fraction.numerator
    )
    return (
        _shuffle_within_strata(
            visits.dropna(subset=[dimension]), [dimension], seed, "estimate"
        )
        .filter(is_sampled)
        .transform(label)
        .groupBy(dimension)
        .agg(
            F.max(_SIZE).alias("visits"),
            F.count("*").alias("sample_visits"),
            F.count_if("converted").alias("sample_conversions"),
        )
        .withColumn(
            "approx_cr_pct",
            percent(F.col("sample_conversions"), F.col("sample_visits")),
        )
    )
