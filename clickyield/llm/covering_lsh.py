"""Covering LSH: link 64-bit fingerprints within a Hamming radius, with no false negatives.

Based on Pagh, "Locality-sensitive hashing without false negatives" (2016). Each bit position gets a
non-zero vector of `radius + 1` bits, and each non-zero vector `v` defines a mask: the positions
whose vector has an odd dot product with `v`. The vectors of any `radius` positions are orthogonal
to some `v`, so that mask excludes every differing bit and the pair shares a bucket in its table.

Near-duplicates cause bucket skew. The members of an oversized bucket can differ only in the
excluded bits, so repeating the construction on those bits splits it without losing any pair.
"""

import json
from collections.abc import Iterator
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.operators.components import find_local_roots
from clickyield.operators.frames import union_all
from clickyield.operators.joins import salted_join
from clickyield.scratch import materialize

MAX_RADIUS = 6
BUCKET_LIMIT = 512

_SIGN_BIT = 63


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return signed 64-bit masks with `fixed_bits` set. Some mask omits any `radius` other bits."""
    # Put unit vectors first so every mask gains a bit as long as more than `radius` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [1 << position for position in range(_SIGN_BIT)] + [-1 << _SIGN_BIT]
    free_bits = list(zip((bit for bit in bits if not bit & fixed_bits), cycle(vectors)))
    return [
        fixed_bits
        + sum(
            bit for bit, vector in free_bits if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (`node`, `other`, `label`) with the same components as pairs within `radius`.

    `fingerprints` must have one row per `fingerprint`, with a `label`; an edge takes the smaller
    label of its endpoints. Each bucket emits a spanning forest instead of all pairs. Buckets larger
    than `bucket_limit` are split until they fit, which affects the cost but not the components.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_RADIUS}")
    # A bucket with only `radius` free bits cannot be split, and has at most 2**radius members.
    max_bucket_size = max(bucket_limit, 2**radius)
    to_split = fingerprints.withColumns({"mask": F.lit(0), "bucket": F.lit(0)})
    masks, finalized = [0], []
    while masks:
        members = _find_candidate_buckets(to_split, masks, radius)
        finalized.append(members.filter(F.col("count") <= max_bucket_size))
        to_split = members.filter(F.col("count") > max_bucket_size)
        masks = [row.mask for row in to_split.select("mask").distinct().collect()]
    member_list = F.collect_list(F.struct("fingerprint", "label"))
    buckets = (
        union_all(finalized)
        .groupBy("bucket")
        .agg(F.sort_array(member_list).alias("members"))
    )
    return buckets.select("members").mapInArrow(
        lambda batches: _iter_spanning_edges(batches, radius),
        "node bigint, other bigint, label bigint",
    )


def _find_candidate_buckets(
    fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Hash fingerprints into the tables that refine their `mask`, and drop singleton buckets."""
    # The number of masks depends on the radius and the split depth, not on the data.
    masks_json = json.dumps({mask: covering_masks(radius, mask) for mask in masks})
    child_masks = F.from_json(F.lit(masks_json), "map<string, array<bigint>>")[
        F.col("mask").cast("string")
    ]
    masked_fingerprint = F.col("fingerprint").bitwiseAND(F.col("mask"))
    entries = (
        fingerprints.select(
            "fingerprint",
            "label",
            "bucket",
            F.posexplode(child_masks).alias("table", "mask"),
        )
        .withColumn("bucket", F.xxhash64("bucket", "table", masked_fingerprint))
        .drop("table")
    )
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    return materialize(salted_join(entries, bucket_sizes, "bucket"))


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["members"]
        fingerprints, labels = (field.to_numpy() for field in buckets.values.flatten())
        roots = np.arange(len(fingerprints))
        for start, end in pairwise(buckets.offsets.to_pylist()):
            bits = fingerprints[start:end].view(np.uint64)
            within_radius = np.bitwise_count(bits[:, None] ^ bits) <= radius
            roots[start:end] = start + find_local_roots(
                *np.nonzero(within_radius), end - start
            )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "node": fingerprints[non_roots],
                "other": fingerprints[roots[non_roots]],
                "label": np.minimum(labels[non_roots], labels[roots[non_roots]]),
            }
        )
