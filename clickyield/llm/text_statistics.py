"""Document-level text statistics for quality filtering."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from clickyield.llm.batches import (
    byte_lengths,
    map_texts,
    to_bytes_and_offsets,
    iter_slices,
)
from clickyield.llm.words import WHITESPACE, Words, coverage_mask, window_hashes
from clickyield.operators.components import mix64

REPEAT_WINDOW = 8
DIVERSITY_SEGMENT_WORDS = 100

_UTF8_LEAD_BYTES = {*range(0x80), *range(0xC0, 0x100)}
_COUNTED_BYTES = {
    "word_chars": sorted(_UTF8_LEAD_BYTES - set(WHITESPACE.encode())),
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_sentence_marks": list(b".!?"),
}
COUNT_FIELDS = (
    "n_words",
    "n_fresh_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTES,
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of `COUNT_FIELDS`. All counts are zero for null or empty text.

    - `word_chars`: code points in words. Capital, digit and punctuation counts are ASCII-only.
    - `n_fresh_words`: distinct words, summed over 100-word segments. Unlike a whole-text distinct
      count, its ratio to the total word count does not fall as the text gets longer.
    - `n_lines`: non-blank lines. `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words in repeated 8-word windows, including the first occurrence.
    """
    return map_texts(
        text, _compute_counts, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )


def sample_statistics(texts: pa.Array) -> pa.Table:
    """Compute the `text_statistics` counts for an in-memory training sample."""
    return pa.Table.from_struct_array(
        pa.concat_arrays(
            [_compute_counts(texts[row_slice]) for row_slice in iter_slices(texts)]
        )
    )


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    codes = _codes(words.values)
    counts = {
        "n_words": words.counts,
        "n_fresh_words": _count_distinct_segment_words(words, codes),
        "n_repeat_words": _count_repeated_words(words, codes),
        **_line_counts(texts),
        **_byte_counts(texts),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _count_distinct_per_group(
    codes: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    pairs = np.sort(group_ids << 32 | codes)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_groups)


def _count_distinct_segment_words(words: Words, codes: np.ndarray) -> np.ndarray:
    positions = np.arange(len(words))
    segment_starts = (
        positions - (positions - words.bounds[words.owners]) % DIVERSITY_SEGMENT_WORDS
    )
    return words.count_per_text(
        _count_distinct_per_group(codes, segment_starts, len(words))
    )


def _count_repeated_words(words: Words, codes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    windows = window_hashes(mix64(words.owners << 32 | codes), REPEAT_WINDOW)[starts]
    _, inverse, occurrences = np.unique(
        windows, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[occurrences[inverse] > 1]
    return words.count_per_text(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
    )


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines.values)) > 0
    text_indices = lines.value_parent_indices().to_numpy()[has_word]
    total = np.bincount(text_indices, minlength=len(texts))
    distinct = _count_distinct_per_group(
        _codes(lines.values)[has_word], text_indices, len(texts)
    )
    return {"n_lines": total, "n_dup_lines": total - distinct}


def _byte_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets)):
        histograms[row] = np.bincount(data[start:end], minlength=256)
    return {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }
