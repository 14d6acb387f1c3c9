"""Multi-index hashing: join 64-bit fingerprints within a Hamming radius, with no false negatives.

See Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
The bits are split into `radius // 3 + 1` blocks. Fingerprints within the radius then differ in at
most two bits of some block, so the index stores every value within two bits of each indexed block,
and a probe needs one equality lookup per block.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_RADIUS = 2


def hamming_join(
    probes: DataFrame, indexed: DataFrame, radius: int, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows whose `fingerprint` and `indexed_fingerprint` differ in at most `radius` bits.

    `on` lists additional equi-join keys. Each pair is returned once, with the columns of both
    DataFrames and its Hamming `distance`.
    """
    if not 0 <= radius <= 64:
        raise ValueError("the radius must be between 0 and 64")
    blocks = _block_layout(radius)
    flip_masks = F.array(
        *(F.lit(_bit_flip_masks(width)).cast("array<bigint>") for _, width in blocks)
    )
    index = (
        indexed.select("*", _explode_blocks(F.col("indexed_fingerprint"), blocks))
        .withColumn("flip", F.explode(flip_masks[F.col("block")]))
        .withColumn("block_value", F.col("block_value").bitwiseXOR(F.col("flip")))
        .drop("flip")
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("indexed_fingerprint"))
    block_matches = [
        F.bit_count(_extract_bits(diff_bits, *block)) <= BLOCK_RADIUS
        for block in blocks
    ]
    # A pair joins once per matching block; deduplicate by keeping only the first.
    is_first_match = (
        F.array_position(F.array(*block_matches), True) == F.col("block") + 1
    )
    return (
        probes.select("*", _explode_blocks(F.col("fingerprint"), blocks))
        .join(index, [*on, "block", "block_value"])
        .withColumn("distance", F.bit_count(diff_bits))
        .filter((F.col("distance") <= radius) & is_first_match)
        .drop("block", "block_value")
    )


def _block_layout(radius: int) -> list[tuple[int, int]]:
    """Return the bit offset and width of each block."""
    count = max(radius // (BLOCK_RADIUS + 1) + 1, 2)
    return [
        (low, high - low)
        for low, high in pairwise(64 * i // count for i in range(count + 1))
    ]


def _bit_flip_masks(width: int) -> list[int]:
    bits = [1 << position for position in range(width)]
    return [
        sum(subset)
        for size in range(BLOCK_RADIUS + 1)
        for subset in combinations(bits, size)
    ]


def _extract_bits(value: Column, offset: int, width: int) -> Column:
    return F.shiftrightunsigned(value, offset).bitwiseAND(2**width - 1)


def _explode_blocks(fingerprint: Column, blocks: list[tuple[int, int]]) -> Column:
    values = F.array(*(_extract_bits(fingerprint, *block) for block in blocks))
    return F.posexplode(values).alias("block", "block_value")
