"""Cross-document substring deduplication using progressively doubled window lengths.

A passage can occur in two documents only if every shorter window inside it does. Short windows are
therefore compared first to prune candidates, and the window length doubles at each level until it
reaches the passage length or no candidates remain: 13, 26 and then 50 words by default.

At each level a candidate passage is represented by its minimizer, the window with the smallest
hash. All occurrences of a passage have the same minimizer, so no duplicate is missed. Adjacent
passages usually share one, so the first level shuffles one row per twenty words. Only the last
level shuffles a row per word, and only for text that is almost certainly duplicated. That level
compares windows by a 96-bit hash.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.llm.batches import iter_slices, sanitize_text
from clickyield.llm.corpus import document_key
from clickyield.llm.words import WHITESPACE, Words, coverage_mask, window_hashes
from clickyield.operators.frames import union_all
from clickyield.scratch import materialize

PASSAGE_WORDS = 50
SEED_WORDS = 13

_MAX_BUFFERED_PROBES = 500_000
# Probes with a null window are partitioned by document and block of 2^10 words.
_RUN_LENGTH_BITS = 10
_WORD_AND_SPACE = re.compile(f"[^{WHITESPACE}]+[{WHITESPACE}]*")

# A probe is a window hash that represents the passages starting at words `first` to `last`.
_PROBE_DTYPE = np.dtype(
    [
        ("window", np.int64),
        ("check", np.int32),
        ("doc_id", np.int64),
        ("text_hash", np.int64),
        ("first", np.int32),
        ("last", np.int32),
    ]
)
_PROBE_SCHEMA = (
    "window bigint, check int, doc_id bigint, text_hash bigint, run bigint, echo_of int"
)


def remove_repeated_passages(
    documents: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed` and `kept_text` for each input row.

    A word and its trailing whitespace are removed if it lies within `passage_words` consecutive
    words that such a document also contains. Matching uses the original input text. Repeats within
    one id are kept, so duplicate rows get identical results. Rows with a null id are excluded from
    matching. Null text is treated as empty, and extra columns are ignored.

    `seed_words` is the window length of the first level and only affects performance. The texts are
    shuffled once, and all levels reuse that shuffle.
    """
    texts = documents.select(document_key(), sanitize_text("text").alias("text"))
    repeats = _find_repeated_passages(texts, passage_words, seed_words)
    texts_with_runs = texts.join(
        _collect_runs_per_document(repeats.filter("has_earlier")), "key", "left"
    )
    return texts_with_runs.mapInArrow(
        partial(_remove_passages, passage_words=passage_words),
        "doc_id bigint, n_words bigint, n_removed bigint, kept_text string",
    )


def find_longest_repeats(
    documents: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Estimate the length of each document's longest shared passage.

    Doubles the window length beyond `passage_words` until no matches remain. Returns `doc_id` and
    `repeat_words` for each id that shares a passage with another. The longest shared passage has at
    least `repeat_words` words and fewer than twice as many.
    """
    texts = documents.select(document_key(), sanitize_text("text").alias("text"))
    repeats = _find_repeated_passages(texts, passage_words, seed_words)
    length, levels = passage_words, []
    while True:
        candidates = materialize(texts.join(_collect_runs_per_document(repeats), "key"))
        levels.append(candidates.select("key.doc_id", F.lit(length).alias("words")))
        if candidates.isEmpty():
            return (
                union_all(levels)
                .groupBy("doc_id")
                .agg(F.max("words").alias("repeat_words"))
            )
        texts = candidates.drop("runs", "echoes")
        repeats = _find_repeats_at_length(
            candidates, 2 * length, 2 * length, run_words=length
        )
        length *= 2


def _find_repeated_passages(
    texts: DataFrame, passage_words: int, seed_words: int
) -> DataFrame:
    if min(passage_words, seed_words) < 1:
        raise ValueError("windows need at least one word")
    candidates = texts.filter("key.doc_id IS NOT NULL")
    length = seed_words
    while length < passage_words:
        repeats = _find_repeats_at_length(
            candidates, length, passage_words, passage_words
        )
        candidates = texts.join(_collect_runs_per_document(repeats), "key")
        length *= 2
    return _find_repeats_at_length(
        candidates, passage_words, passage_words, passage_words
    )


def _find_repeats_at_length(
    candidates: DataFrame, length: int, passage_words: int, run_words: int
) -> DataFrame:
    """Find passages whose minimizer of `length` words occurs under more than one id.

    Returns `key`, `run`, `echo_of` and `has_earlier`.

    `candidates` has `key`, `text` and, after the first level, the `runs` of remaining candidate
    passages of `run_words` words. A run packs its start offset and size into a bigint. A run with
    `echo_of` set is a match only if the passage starting at that offset in the same text is.
    """

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                buffer.append(
                    _build_probes(batch[row_slice], length, passage_words, run_words)
                )
                if sum(map(len, buffer)) >= _MAX_BUFFERED_PROBES:
                    yield from _pre_aggregate_probes(np.concatenate(buffer))
                    buffer.clear()
        if buffer:
            yield from _pre_aggregate_probes(np.concatenate(buffer))

    is_resolved = F.col("window").isNull()
    salt = F.xxhash64("doc_id", F.shiftright("run", 32 + _RUN_LENGTH_BITS))
    window_spec = Window.partitionBy("window", "check", F.when(is_resolved, salt))
    min_doc_id = F.min("doc_id").over(window_spec)
    max_doc_id = F.max("doc_id").over(window_spec)
    flagged_probes = candidates.mapInArrow(generate_probes, _PROBE_SCHEMA).select(
        F.struct("doc_id", "text_hash").alias("key"),
        "run",
        "echo_of",
        (is_resolved | (min_doc_id < max_doc_id)).alias("repeats"),
        (is_resolved | (min_doc_id < F.col("doc_id"))).alias("has_earlier"),
    )
    return flagged_probes.filter("repeats").drop("repeats")


def _collect_runs_per_document(passages: DataFrame) -> DataFrame:
    is_backref = F.col("echo_of").isNotNull()
    runs = F.collect_set(F.when(~is_backref, F.col("run"))).alias("runs")
    backrefs = F.collect_set(F.when(is_backref, F.struct("run", "echo_of"))).alias(
        "echoes"
    )
    return passages.groupBy("key").agg(runs, backrefs).filter(F.size("runs") > 0)


def _run_bounds(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return batch-level start and end word offsets of `runs` and their back-references (`echoes`)."""

    def get_text_offsets(lists: pa.Array) -> np.ndarray:
        return np.repeat(words.bounds[:-1], lists.value_lengths().fill_null(0))

    def unpack_runs(runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
        packed = runs.to_numpy()
        starts = offsets + (packed >> 32)
        return np.stack([starts, starts + (packed & 0xFFFFFFFF)])

    matched_bounds = unpack_runs(
        batch["runs"].flatten(), get_text_offsets(batch["runs"])
    )
    backrefs = batch["echoes"].flatten()
    offsets = get_text_offsets(batch["echoes"])
    is_matched = coverage_mask(*matched_bounds, len(words))[
        offsets + backrefs.field("echo_of").to_numpy()
    ]
    return np.hstack(
        [matched_bounds, unpack_runs(backrefs.field("run"), offsets)[:, is_matched]]
    )


def _build_probes(
    batch: pa.RecordBatch, length: int, passage_words: int, run_words: int
) -> np.ndarray:
    words = Words(batch["text"])
    starts = words.window_starts(passage_words)
    if "runs" in batch.schema.names:
        is_candidate = coverage_mask(*_run_bounds(batch, words), len(words))
        starts = starts[
            is_candidate[starts] & is_candidate[starts + passage_words - run_words]
        ]
    minimizers = _sliding_minimum(
        window_hashes(words.hashes, length), passage_words - length + 1
    )
    windows = minimizers[starts]
    text_indices = words.owners[starts]
    is_adjacent = (np.diff(starts) == 1) & (np.diff(text_indices) == 0)
    first, last = _find_contiguous_runs(
        is_adjacent & (np.diff(windows) == 0), len(starts)
    )

    probes = np.zeros(len(first), _PROBE_DTYPE)
    rows = text_indices[first]
    probes["window"] = windows[first]
    if length == passage_words:
        probes["check"] = window_hashes(~words.hashes, length)[starts[first]] >> 32
    for name in ("doc_id", "text_hash"):
        probes[name] = batch["key"].field(name).to_numpy()[rows]
    probes["first"] = starts[first] - words.bounds[rows]
    probes["last"] = starts[last] - words.bounds[rows]
    return probes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_contiguous_runs(
    continues_run: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's first and last index. `continues_run[i]` links items `i` and `i + 1`."""
    is_boundary = np.ones(size + 1, bool)
    is_boundary[1:-1] = ~continues_run
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def _pre_aggregate_probes(probes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate probes map-side so that a very common window cannot skew the shuffle.

    Only a window's minimum and maximum id need to be compared across tasks. Probes with ids in
    between are resolved locally, since they are known to have an earlier copy, and are emitted with
    a null window. So are back-references (`echo_of`): only one occurrence of a window per text is
    compared, and the other occurrences reuse its result.
    """
    order = np.lexsort((probes["check"], probes["window"]))
    window, check, doc_id, text_hash = (
        probes[name][order] for name in _PROBE_DTYPE.names[:4]
    )
    same_window = (np.diff(window) == 0) & (np.diff(check) == 0)
    first, last = _find_contiguous_runs(same_window, len(order))
    min_doc_id = np.repeat(np.minimum.reduceat(doc_id, first), last - first + 1)
    max_doc_id = np.repeat(np.maximum.reduceat(doc_id, first), last - first + 1)
    is_resolved = np.empty(len(order), bool)
    is_resolved[order] = (min_doc_id < doc_id) & (doc_id < max_doc_id)

    same_key = (np.diff(doc_id) == 0) & (np.diff(text_hash) == 0)
    first, last = _find_contiguous_runs(same_window & same_key, len(order))
    first_occurrence = np.empty_like(order)
    first_occurrence[order] = np.repeat(order[first], last - first + 1)
    is_backref = ~is_resolved & (first_occurrence != np.arange(len(order)))
    yield _probes_to_batch(probes[~is_resolved & ~is_backref], settled=False)
    yield _probes_to_batch(
        probes[is_backref],
        settled=True,
        echo_of=probes["first"][first_occurrence[is_backref]],
    )

    resolved = probes[is_resolved]
    same_text = (np.diff(resolved["doc_id"]) == 0) & (
        np.diff(resolved["text_hash"]) == 0
    )
    is_adjacent = resolved["first"][1:] == resolved["last"][:-1] + 1
    first, last = _find_contiguous_runs(same_text & is_adjacent, len(resolved))
    merged = resolved[first]
    merged["last"] = resolved["last"][last]
    yield _probes_to_batch(merged, settled=True)


def _probes_to_batch(
    probes: np.ndarray, settled: bool, echo_of: np.ndarray | None = None
) -> pa.RecordBatch:
    columns = {name: pa.array(probes[name]) for name in _PROBE_DTYPE.names[:4]}
    if settled:
        columns["window"] = pa.nulls(len(probes), pa.int64())
    sizes = probes["last"] - probes["first"] + 1
    columns["run"] = probes["first"].astype(np.int64) << 32 | sizes
    columns["echo_of"] = (
        pa.nulls(len(probes), pa.int32()) if echo_of is None else echo_of
    )
    return pa.record_batch(columns)


def _remove_passages(
    batches: Iterator[pa.RecordBatch], passage_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in iter_slices(full_batch["text"])
    ):
        words = Words(batch["text"])
        starts, ends = _run_bounds(batch, words)
        remove_mask = coverage_mask(starts, ends + passage_words - 1, len(words))
        n_removed = words.count_per_text(remove_mask)
        texts = batch["text"].to_pylist()
        for row in np.flatnonzero(n_removed):
            keep_mask = ~remove_mask[words.bounds[row] : words.bounds[row + 1]]
            texts[row] = "".join(
                compress(_WORD_AND_SPACE.findall(texts[row]), keep_mask.tolist())
            )
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_words": words.counts,
                "n_removed": n_removed,
                "kept_text": pa.array(texts, batch["text"].type),
            }
        )
