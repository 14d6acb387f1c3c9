"""64-bit SimHash fingerprints, where similar texts have a small Hamming distance."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from clickyield.llm.batches import (
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    to_bytes_and_offsets,
)
from clickyield.llm.words import Words

SEED = 42

_PACKED_COUNTER_MASK = np.uint64(1 << 32 | 1)


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Return the SimHash fingerprint as a bigint.

    A bit is set if it is set in more than half of the shingle hashes. A shingle is `shingle_words`
    consecutive words, ASCII-lowercased, joined with spaces and hashed with XXH64. Every occurrence
    of a shingle counts. A shorter text forms a single shingle, and a text with no words returns 0.
    """
    return map_texts(
        text, lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)

    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    text_bytes = data.tobytes()
    spans = zip(
        offsets[starts].data,
        (offsets[starts + np.repeat(widths, shingle_counts)] - 1).data,
    )
    hash_iter = (xxh64_intdigest(text_bytes[start:end], SEED) for start, end in spans)
    hashes = np.fromiter(hash_iter, np.uint64, len(starts))

    fingerprints = np.zeros(len(texts), np.int64)
    fingerprints[shingle_counts > 0] = _majority_bits(
        hashes, shingle_counts[shingle_counts > 0]
    )
    return pa.array(fingerprints)


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each contiguous group of hashes.

    Each sum packs two 32-bit counters, so one pass counts both a low and a high bit.
    """
    starts = sizes_to_offsets(sizes)[:-1]
    bit_counts = np.empty((len(sizes), 64), np.int64)
    for bit in range(32):
        packed_sums = np.add.reduceat(hashes >> bit & _PACKED_COUNTER_MASK, starts)
        bit_counts[:, bit], bit_counts[:, bit + 32] = (
            packed_sums & 0xFFFFFFFF,
            packed_sums >> 32,
        )
    return np.packbits(2 * bit_counts > sizes[:, None], bitorder="little").view("<i8")
