"""Canonical, length-limited Huffman coding for token ids.

Codes are written most significant bit first, and each document is byte-aligned. Checkpoints store
the bit offset of every `BLOCK_TOKENS`-th id in a document so that blocks decode independently:
a reader can seek to any block, and decoding is vectorized across all blocks in a batch.
"""

from functools import cached_property

import numpy as np

from clickyield.llm.batches import sizes_to_offsets, concat_ranges

BLOCK_TOKENS = 256
MAX_CODE_LENGTH = 24

_LENGTH_BITS = 5


def limited_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return each id's optimal code length, limited to `max_length` bits. Unused ids get 0.

    Implements the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 2**max_length:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_length} bits"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_weights = counts[ids_by_frequency]
    weights, leaf_masks = leaf_weights[:0], []
    for _ in range(max_length):
        weights = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(leaf_weights))
    lengths = np.zeros(len(counts), np.int64)
    num_selected = max(2 * len(leaf_weights) - 2, len(leaf_weights))
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_frequency[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


def block_counts(sizes: np.ndarray) -> np.ndarray:
    return -(-sizes // BLOCK_TOKENS)


def _block_indices(blocks_per_doc: np.ndarray) -> np.ndarray:
    return concat_ranges(np.zeros_like(blocks_per_doc), blocks_per_doc)


class HuffmanCode:
    """A canonical Huffman code built from per-id `lengths`, with codes ordered by (length, id)."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self._width = int(self.lengths.max(initial=1))

    @cached_property
    def _layout(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order and the number of decoding table slots for each."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a uint64."""
        ids, slot_counts = self._layout
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = sizes_to_offsets(slot_counts)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping the next `_width` bits to a packed id and code length."""
        ids, slot_counts = self._layout
        table = np.zeros(1 << self._width, np.uint32)
        table[: slot_counts.sum()] = np.repeat(
            ids << _LENGTH_BITS | self.lengths[ids], slot_counts
        )
        return table

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode documents and return their bytes, byte offsets and checkpoints.

        `sizes` holds the number of ids in each document, which must be at least 1.
        """
        doc_offsets = sizes_to_offsets(sizes)
        ids = ids.astype(np.intp)
        bit_lengths = self.lengths.take(ids).astype(np.int64)
        if not bit_lengths.all():
            raise ValueError("an id has no code")
        bit_lengths[doc_offsets[1:] - 1] += (
            -np.add.reduceat(bit_lengths, doc_offsets[:-1]) % 8
        )
        offsets = sizes_to_offsets(bit_lengths)

        # At least one code starts in every 32-bit word, and each code spans at most two words.
        shifts = (offsets[:-1] & 31).astype(np.uint8)
        word_starts = np.concatenate(
            [[0], np.flatnonzero(shifts[1:] < shifts[:-1]) + 1]
        )
        word_pairs = np.bitwise_or.reduceat(
            self._codes.take(ids) >> shifts, word_starts
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)

        blocks_per_doc = block_counts(sizes)
        starts = np.repeat(doc_offsets[:-1], blocks_per_doc)
        checkpoints = (
            offsets[starts + BLOCK_TOKENS * _block_indices(blocks_per_doc)]
            - offsets[starts]
        )
        return (
            words.astype(">u4").view(np.uint8),
            offsets[doc_offsets] // 8,
            checkpoints,
        )

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of `encode` back into token ids."""
        blocks_per_doc = block_counts(sizes)
        remaining = np.repeat(sizes, blocks_per_doc) - BLOCK_TOKENS * _block_indices(
            blocks_per_doc
        )
        offsets = checkpoints + 8 * np.repeat(byte_offsets[:-1], blocks_per_doc)
        return self.decode_blocks(data, offsets, np.minimum(remaining, BLOCK_TOKENS))

    def decode_blocks(
        self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode `sizes[i]` ids from each bit offset `offsets[i]`, with one table lookup per id."""
        num_steps = int(sizes.max(initial=0))
        # Short blocks are decoded past their end; the extra ids are masked out before returning.
        padded = np.pad(data, (0, num_steps * MAX_CODE_LENGTH // 8 + 4))
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        entries = np.empty((num_steps, len(offsets)), np.uint32)
        offsets = offsets.astype(np.int64)
        for step in range(num_steps):
            bits = lookahead.take(offsets >> 3) << (offsets.astype(np.uint32) & 7)
            entries[step] = self._table.take(bits >> (32 - self._width))
            offsets += entries[step] & (2**_LENGTH_BITS - 1)
        return entries.T[np.arange(num_steps) < sizes[:, None]] >> _LENGTH_BITS
