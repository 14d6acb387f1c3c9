"""Array expressions that Spark lacks, composed from its higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative results of `combine` over an integer array.

    Appending to an array copies it, so long inputs are scanned in chunks.
    """

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        def append_result(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.slice(
            F.aggregate(chunk, F.array(initial), append_result), 2, _SCAN_CHUNK_SIZE
        )

    def scan_in_chunks(items: Column) -> Column:
        def append_chunk(acc: Column, start: Column) -> Column:
            last = F.element_at(F.element_at(acc, -1), -1)
            return F.concat(
                acc, F.array(scan_chunk(F.slice(items, start, _SCAN_CHUNK_SIZE), last))
            )

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
        )
        return F.flatten(F.aggregate(starts, F.array(F.array(F.lit(0))), append_chunk))

    return let(values, scan_in_chunks)
