"""Pack documents into fixed-length training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed
to minimize the sum of N(g)^2, which keeps gaps of every size available so that later pieces can
fit exactly. Based on Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006).

Pieces are ranked by length and assigned round-robin to groups of bounded size. Each group therefore
has the corpus's length distribution and is packed independently. Only lengths, not tokens, are
shuffled to the groups.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.tokens import TOKEN_ID_DTYPE
from clickyield.operators.ranking import with_row_index
from clickyield.scratch import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 25_000

_LAST_RESORT, _IMPOSSIBLE = 2**40, 2**50


def split_into_pieces(
    tokenized: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split `tokens.tokenize` output into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    Documents of up to `capacity` tokens are not split. Longer ones are split into pieces of
    `capacity` tokens, followed by any remainder.
    """

    def build_piece(start: Column) -> Column:
        ids = F.substring(
            "ids",
            start * TOKEN_ID_DTYPE.itemsize + 1,
            capacity * TOKEN_ID_DTYPE.itemsize,
        )
        length = F.least(F.col("n_tokens") - start, F.lit(capacity))
        return F.struct(start.alias("start"), length.alias("length"), ids.alias("ids"))

    pieces = F.transform(
        F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(capacity)), build_piece
    )
    exploded = tokenized.select(
        "doc_id", F.posexplode(pieces).alias("piece", "content")
    )
    return exploded.select("doc_id", "piece", "content.*")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and a positive `length`.

    Every row is assigned exactly once, including duplicates and rows with a null id, and pieces are
    contiguous within a sequence. Length ties are broken by id, so the packing is deterministic.
    Other columns are preserved, but an existing `sequence_id` or `offset` is overwritten.
    """
    row = F.struct("*").alias("row")
    unassigned = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        unassigned.select(row, F.monotonically_increasing_id().alias("number"))
    )
    num_groups = indexed.count() // pieces_per_group + 1
    lengths = indexed.select("number", "row.doc_id", "row.piece", "row.length")
    ranked = with_row_index(
        lengths, "rank", [F.desc("length"), "doc_id", "piece", "number"]
    )
    assignments = (
        ranked.select("number", "length", "rank")
        .withColumn("group", (F.col("rank") % num_groups).cast("int"))
        .repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity),
            "number bigint, sequence_id bigint, offset bigint",
        )
    )
    return indexed.join(assignments, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.reduce(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int, free_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin id and offset.

    A bin's id is the index of its first item. Ties are broken by best fit. Opening a bin carries no
    penalty until `free_bins` exist; after that, one is opened only if the item fits in no open bin.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for index, length in enumerate(lengths):
        # Change in the sum of squares, indexed by the gap remaining after placement.
        cost_delta = np.where(
            gap_counts[length:] > 0, 1 - 2 * gap_counts[length:], _IMPOSSIBLE
        )
        cost_delta[-1] = 0 if free_bins > 0 else _LAST_RESORT
        cost_delta[1:] += 2 * gap_counts[1 : len(cost_delta)] + 1
        remaining_gap = int(cost_delta.argmin())
        gap = remaining_gap + length
        if gap == capacity:
            bin_id = index
            free_bins -= 1
        else:
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if remaining_gap:
            bins_by_gap[remaining_gap].append(bin_id)
            gap_counts[remaining_gap] += 1
        bin_ids[index], offsets[index] = bin_id, capacity - gap
    return bin_ids, offsets


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack a group by decreasing length. Each sequence's id is the rank of its first piece.

    Sum-of-squares is an online algorithm that assumes more items will arrive, so it would leave
    many sequences partially filled. `free_bins` is therefore set to the lower bound on the number
    of bins. If the result exceeds that bound, retry with `free_bins=0` and keep the better packing.
    """
    group = group.sort_by("rank")
    lengths = group["length"].to_pylist()
    if not all(length and 1 <= length <= capacity for length in lengths):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    min_bins = -(-sum(lengths) // capacity)
    bin_ids, offsets = pack_sum_of_squares(lengths, capacity, min_bins)
    if (num_bins := np.sum(offsets == 0)) > min_bins:
        fallback_packing = pack_sum_of_squares(lengths, capacity, 0)
        if np.sum(fallback_packing[1] == 0) < num_bins:
            bin_ids, offsets = fallback_packing
    sequence_ids = group["rank"].take(bin_ids)
    return pa.table(
        {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
    )
