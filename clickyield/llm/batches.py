"""Running NumPy and Arrow code inside tasks, a bounded slice of rows at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1024 * 1024


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut string or binary values into runs of about `limit` bytes. No value is split."""
    filled = np.cumsum(byte_lengths(values)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(cuts))


def sanitize_text(text: Column | str) -> Column:
    """The text as tasks expect it: empty for null, and with broken UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column computed by `function`, which turns an array of texts into one value for each."""

    def per_slice(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[part]) for part in iter_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(per_slice, result_type)(sanitize_text(text))


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of string or binary values back to back, and the bounds of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """The binary values that lie between the byte `bounds` of `data`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
