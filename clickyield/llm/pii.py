"""Detect and mask PII row by row using built-in Spark functions, without a shuffle.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums filter
them, and context words adjust each span's confidence score.
"""

import codecs
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.arrays import let, prefix_scan
from clickyield.llm.pii_recognizers import (
    NEGATIVE_CONTEXT_WORDS,
    RECOGNIZERS,
    Recognizer,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (`start`, `rank`, `end`, `kind`, `score`) spans, empty for null text.

    Offsets are zero-based code points, and `end` is exclusive. Each recognizer uses its leftmost
    non-overlapping matches, and a match that fails validation is dropped without trying a shorter
    one. Spans of different kinds may overlap. Spans are sorted by `start`, then by `rank`, the index
    of their recognizer. The context window extends up to `CONTEXT_CHARS` on each side and stops at
    an adjacent match of the same kind.
    """

    def detect_spans(full_text: Column) -> Column:
        spans_by_prefilter = defaultdict(list)
        for rank, recognizer in enumerate(recognizers):
            spans_by_prefilter[recognizer.screen].append(
                _find_validated_spans(full_text, recognizer, rank)
            )
        spans = [
            F.when(prefilter(full_text), F.concat(*span_arrays)).otherwise(F.array())
            for prefilter, span_arrays in spans_by_prefilter.items()
        ]
        return F.sort_array(
            F.filter(F.concat(*spans), lambda span: span["score"] >= min_score)
        )

    return let(F.coalesce(text, F.lit("")), detect_spans)


def mask_spans(text: Column | str, spans: Column) -> Column:
    """Replace each span from `find_pii_spans` with a tag such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's tag. Text without spans is unchanged.
    """

    def build_masked_text(
        pii_spans: Column, utf32_bytes: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def build_masked_segment(span: Column, index: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            is_disjoint = span["start"] >= max_ends[index]
            return F.when(
                is_disjoint, F.concat(slice_text(max_ends[index], span["start"]), tag)
            )

        suffix = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.length(utf32_bytes), 2)
        )
        return F.concat(
            F.array_join(F.transform(pii_spans, build_masked_segment), ""), suffix
        )

    def replace_spans(pii_spans: Column) -> Column:
        # UTF-32 allows constant-time slicing, whereas each UTF-8 slice scans from the start.
        utf32_bytes = F.encode(text, "UTF-32")
        max_ends = prefix_scan(pii_spans["end"], F.greatest)
        masked_text = let(
            utf32_bytes,
            lambda data: let(
                max_ends, lambda ends: build_masked_text(pii_spans, data, ends)
            ),
        )
        return F.when(F.size(pii_spans) > 0, masked_text).otherwise(F.coalesce(text))

    return let(spans, replace_spans)


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in `text`, preserving all rows and columns. Null text stays null.

    If an `n_chars` column exists, it is recomputed for rows whose text changed.
    """
    masked_text = mask_spans("text", find_pii_spans("text", recognizers, min_score))
    wrapped = documents.select(F.struct("*").alias("row"), masked_text.alias("clean"))
    row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in documents.columns:
        length = F.length("clean").cast(documents.schema["n_chars"].dataType)
        has_changed = F.col("clean") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(has_changed, length).otherwise(F.col("row.n_chars"))
        )
    return wrapped.select(F.inline(F.array(row)))


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's scored spans. Offsets are prefix sums of gap and match lengths."""

    def score_matches(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            width = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[index], width), F.left(gaps[index + 1], width)
            )
            bonus = F.when(
                _contains_any_word(context, recognizer.context), CONTEXT_BONUS
            ).otherwise(0)
            penalty = F.when(
                _contains_any_word(context, NEGATIVE_CONTEXT_WORDS),
                NEGATIVE_CONTEXT_PENALTY,
            ).otherwise(0)
            span = F.struct(
                (ends[index + 1] - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                ends[index + 1].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.round(
                    F.least(recognizer.score + bonus - penalty, F.lit(1.0)), 6
                ).alias("score"),
            )
            return F.when(recognizer.confirm(match), span)

        return F.filter(F.transform(matches, build_span), lambda span: span.isNotNull())

    def locate_spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return let(
            prefix_scan(lengths, lambda acc, x: acc + x),
            lambda ends: score_matches(matches, gaps, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    if not words:
        return F.lit(False)
    return context.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b")
