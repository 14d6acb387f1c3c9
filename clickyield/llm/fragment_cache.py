"""A token id cache for short text fragments, with vectorized lookups.

With a million fragments, a Python dict lookup costs more than all other per-word processing.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from clickyield.llm.batches import binary_array, concat_ranges

LOOKUP_FRAGMENTS = 32_768

_KEY_BYTES = 24
# Keys are padded with 0xFF, which never occurs in UTF-8. Row n pads a fragment of n bytes.
_PADDING = (np.arange(_KEY_BYTES) >= np.arange(_KEY_BYTES + 1)[:, None]).astype(
    np.uint8
) * 0xFF
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_IDS_PER_FRAGMENT = 8


class FragmentCache:
    """An open-addressing hash table keyed by exact fragment, cleared once it exceeds `capacity`.

    `encode` is called with the cache misses and returns their token ids and per-fragment counts.
    """

    def __init__(
        self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], capacity: int
    ):
        self._encode, self._capacity = encode, capacity
        max_entries = capacity + LOOKUP_FRAGMENTS
        self._slot_bits = (2 * max_entries).bit_length()
        self._slots = np.full(1 << self._slot_bits, -1, np.int32)
        self._keys = np.empty((max_entries, _KEY_BYTES // 8), np.uint64)
        self._bounds = np.zeros(max_entries + 1, np.int64)
        self._ids = np.empty(0, np.uint32)
        self._size = 0

    def ids_of(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and counts for up to `LOOKUP_FRAGMENTS` fragments split at `offsets`."""
        num_cached_ids = self._bounds[self._size]
        if (
            self._size > self._capacity
            or num_cached_ids > _IDS_PER_FRAGMENT * self._capacity
        ):
            self._slots.fill(-1)
            self._size = 0
        text = data[offsets[0] : offsets[-1]].tobytes() + bytes(_KEY_BYTES)
        offsets = offsets - offsets[0]
        entries, misses = self._find_or_add(text, offsets[:-1], np.diff(offsets))
        self._store(
            *self._encode(binary_array(text, offsets).view(pa.string()).take(misses))
        )
        starts = self._bounds.take(entries)
        counts = self._bounds[1:].take(entries) - starts
        return self._ids.take(concat_ranges(starts, counts)), counts

    def _find_or_add(
        self, text: bytes, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each fragment's entry index, and the indices of new fragments in entry order."""
        entries = np.empty(len(starts), np.int64)
        oversized = np.flatnonzero(sizes > _KEY_BYTES)
        entries[oversized] = self._size + np.arange(len(oversized))
        misses = [oversized]
        num_entries = self._size + len(oversized)

        pending = np.flatnonzero(sizes <= _KEY_BYTES)
        windows = np.ndarray(len(text) - _KEY_BYTES, f"V{_KEY_BYTES}", text, strides=1)
        keys = (
            windows[starts.take(pending)]
            .view(np.uint64)
            .reshape(-1, self._keys.shape[1])
        )
        keys |= _PADDING.view(np.uint64).take(sizes.take(pending), axis=0)
        hashes = ((keys[:, 2] * _HASH_FACTOR + keys[:, 1]) * _HASH_FACTOR) ^ keys[:, 0]
        slots = ((hashes ^ hashes >> 32) * _HASH_FACTOR >> (64 - self._slot_bits)).view(
            np.int64
        )
        while len(pending):
            slot_entries = self._slots.take(slots)
            vacant = np.flatnonzero(slot_entries < 0)
            new_slots, first_idx, inverse = np.unique(
                slots[vacant], return_index=True, return_inverse=True
            )
            self._slots[new_slots] = num_entries + np.arange(len(new_slots))
            self._keys[num_entries : num_entries + len(new_slots)] = keys[
                vacant[first_idx]
            ]
            slot_entries[vacant] = num_entries + inverse
            misses.append(pending[vacant[first_idx]])
            num_entries += len(new_slots)

            entries[pending] = slot_entries
            key_diff = self._keys.take(slot_entries, axis=0) ^ keys
            collisions = np.flatnonzero(
                (key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2]) != 0
            )
            pending = pending[collisions]
            keys = keys[collisions]
            slots = (slots[collisions] + 1) % len(self._slots)
        return entries, np.concatenate(misses)

    def _store(self, token_ids: np.ndarray, counts: np.ndarray) -> None:
        start = self._bounds[self._size]
        new_size = self._size + len(counts)
        if start + len(token_ids) > len(self._ids):
            self._ids = np.pad(self._ids, (0, start + len(token_ids)))
        self._ids[start : start + len(token_ids)] = token_ids
        self._bounds[self._size + 1 : new_size + 1] = start + np.cumsum(counts)
        self._size = new_size
