"""Substring matching of free text against a short, ordered vocabulary."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def vocabulary_code(value: Column, vocabulary: Sequence[str]) -> Column:
    """Return the index of the first term that contains the value or is contained in it.

    Matching is case-insensitive and indices are zero-based. Null or unmatched values map to
    `len(vocabulary)`.
    """
    text = F.lower(value)
    matches = [
        F.when(text.contains(term.lower()) | F.lit(term.lower()).contains(text), idx)
        for idx, term in enumerate(vocabulary)
    ]
    return F.coalesce(*matches, F.lit(len(vocabulary)))
