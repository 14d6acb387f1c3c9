"""Tokenize batches of texts into flat word arrays, splitting on ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickyield.llm.batches import sizes_to_offsets, byte_lengths, concat_ranges
from clickyield.operators.components import mix64

WHITESPACE = " \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class Words:
    """Flattened words of a batch of texts. Text `i` spans `values[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = byte_lengths(tokens.values) > 0
        self.values = tokens.values.filter(is_word).cast(pa.binary())
        self.bounds = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A deterministic 64-bit hash of each word's bytes."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every `length`-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(mask)[self.bounds])


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` words by combining the hashes of two sub-windows."""
    hashes, window_size = word_hashes, 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        window_size += step
    return hashes


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any `[start, end)` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
