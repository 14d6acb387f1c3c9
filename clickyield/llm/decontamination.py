"""Detect benchmark contamination in training documents using only built-in Spark functions.

Texts are lowercased, tokenized into alphanumeric words and split into overlapping shingles.
Shingles are weighted by inverse item frequency, so shared benchmark boilerplate counts for little.

1. Slide a window of each item length over each document, one word at a time.
2. Compute a weighted 64-bit SimHash for each item and window.
3. Use a multi-index join to find every item of the window's length within the Hamming radius.
4. Verify candidates with the exact weighted Jaccard similarity of the two shingle sets.

Fingerprinting all windows would cost a SimHash per word and item length. A window can only pass
step 4 if enough of its shingles occur in the benchmark, so the others are skipped. This prefilter
is not item-specific and does not affect results; disable it with `MatchConfig(screen=False)`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.arrays import let
from clickyield.llm.corpus import document_key, keyed_rows
from clickyield.llm.hamming_index import hamming_join
from clickyield.operators.frames import evaluate_once
from clickyield.operators.joins import (
    lookup_join,
    estimate_size_bytes,
    broadcast_or_salted_join,
)
from clickyield.scratch import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"
_MAX_WEIGHT = 1_000
_WINDOW_KEYS = ("key", "length", "start")
_WINDOWS_PER_CHUNK = 256


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items.

    At a similarity of 0.8, fingerprints differ in about 10 bits, and in over 17 in 0.5% of cases.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    screen: bool = True


def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best window per document and matching `benchmark` item (`item_id`, `text`).

    Columns: `doc_id`, `item_id`, the window's `start` and `length` in words, `similarity` and the
    Hamming `distance`. Ties go to the earliest window. A document shorter than an item is treated
    as one window. An item shorter than a shingle must match word for word. Null texts and texts
    without words never match. Duplicate rows in either table count once, null ids are kept, and
    extra columns are ignored.
    """
    leaks = _find_leaks(documents, benchmark, config)
    return leaks.select(
        "key.doc_id", "item_id", "start", "length", "similarity", "distance"
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its number of leaked items, `n_items`.

    `item_id` and `similarity` describe the best match from `find_benchmark_leaks`, with ties going
    to the smaller id. Both are null for a clean document.
    """
    best_item_id = F.min(F.struct(-F.col("similarity"), "item_id"))["item_id"]
    leaks = _find_leaks(documents, benchmark, config)
    leak_stats = leaks.groupBy("key").agg(
        F.count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    return lookup_join(
        documents.select(document_key()), leak_stats, "key", "left"
    ).select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "similarity",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows matched by `find_benchmark_leaks`, preserving all columns."""
    contaminated_keys = (
        _find_leaks(documents, benchmark, config).select("key").distinct()
    )
    return lookup_join(
        keyed_rows(documents), contaminated_keys, "key", "left_anti"
    ).select("row.*")


class _LookupTable:
    """A benchmark lookup table. Its size is estimated once, and it is broadcast only if small."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        self.size = estimate_size_bytes(self.rows)

    def attach(
        self, rows: DataFrame, join_key: str, column: Column | str, how: str = "inner"
    ):
        return broadcast_or_salted_join(
            rows, self.rows.select(join_key, column), self.size, join_key, how
        )


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    if not 0 < config.min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    items, vocabulary = _index_benchmark(benchmark, config)
    texts = documents.select(document_key(), "text")
    if config.screen:
        window_spans = _candidate_windows(texts, items, vocabulary, config)
    else:
        window_spans = _all_windows(texts, items.rows)
    shingles = _window_shingles(_chunk_windows(window_spans), "key", config)
    windows = materialize(_compute_fingerprints(shingles, _WINDOW_KEYS, vocabulary))

    probes = windows.select(*_WINDOW_KEYS, "fingerprint")
    indexed = items.rows.select(
        "item", "length", F.col("fingerprint").alias("indexed_fingerprint")
    )
    candidates = hamming_join(probes, indexed, config.radius, ["length"])
    candidate_shingles = candidates.join(
        windows.drop("fingerprint"), list(_WINDOW_KEYS)
    )
    pairs = items.attach(candidate_shingles, "item", F.col("shingles").alias("wanted"))
    similarity = evaluate_once(_weighted_jaccard(F.col("shingles"), F.col("wanted")))
    best_match = F.min(
        F.struct(-F.col("similarity"), "start", "length", "distance", "similarity")
    )
    return (
        pairs.withColumn("similarity", similarity)
        .filter(F.col("similarity") >= config.min_similarity)
        .groupBy("key", F.col("item.item_id").alias("item_id"))
        .agg(best_match.alias("best"))
        .select(
            "key",
            "item_id",
            "best.start",
            "best.length",
            "best.similarity",
            "best.distance",
        )
    )


def _index_benchmark(
    benchmark: DataFrame, config: MatchConfig
) -> tuple[_LookupTable, _LookupTable]:
    """Build lookup tables of item fingerprints and each shingle's `weight` and item `lengths`."""
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    tokenized = benchmark.select(item_key, _extract_words()).withColumn(
        "length", F.array_size("words")
    )
    tokenized = tokenized.filter("length > 0").dropDuplicates(["item"])
    shingles = _window_shingles(
        tokenized.withColumn("places", _window_structs(F.lit([0]))), "item", config
    )

    # Inverse item frequency, scaled so that a shingle unique to one item has the maximum weight.
    num_items = F.lit(max(tokenized.count(), 1))
    idf = F.log1p(num_items / F.count("*")) / F.log1p(num_items)
    vocabulary = _LookupTable(
        shingles.groupBy("shingle").agg(
            F.ceil(_MAX_WEIGHT * idf).alias("weight"),
            F.collect_set("length").alias("lengths"),
        )
    )
    return (
        _LookupTable(_compute_fingerprints(shingles, ["item", "length"], vocabulary)),
        vocabulary,
    )


def _all_windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return each document's `words` and all its window spans (`places`) for each item length."""
    tokenized = texts.select("key", _extract_words()).withColumn(
        "length", _explode_distinct_sizes(items, F.col("length"))
    )
    return tokenized.withColumn(
        "places",
        _window_structs(F.sequence(F.lit(0), _last_window_start(F.col("length")))),
    )


def _candidate_windows(
    texts: DataFrame, items: _LookupTable, vocabulary: _LookupTable, config: MatchConfig
) -> DataFrame:
    """Return the subset of `_all_windows` sharing enough shingles with items of the same length."""
    # A match shares at least `min_similarity` of the item's weight, giving a minimum shingle count.
    weights = F.col("shingles.weight")
    item_min_overlap = F.ceil(
        config.min_similarity * _array_sum(weights) / F.array_max(weights) - 1e-9
    )
    min_overlap = F.greatest(F.min(item_min_overlap), F.lit(1)).cast("int")
    thresholds = items.rows.groupBy("length").agg(min_overlap.alias("quota"))

    position = F.col("position")
    width = F.col("width")
    shingles = (
        texts.select("key", _extract_words())
        .withColumn("width", _explode_distinct_sizes(items.rows, _width(config)))
        .filter(F.array_size("words") >= width)
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.array_size("words") - width))
        )
        .select(
            "key", position, _hash_shingle(position, width, config).alias("shingle")
        )
    )
    hits = (
        vocabulary.attach(shingles, "shingle", "lengths")
        .select("key", "position", F.explode("lengths").alias("length"))
        .groupBy("key", "length")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )
    candidates = broadcast_or_salted_join(
        hits, thresholds, items.size, "length"
    ).filter("size(positions) >= quota")
    dense_windows = F.flatten(F.collect_list(_dense_windows(config)))
    window_spans = candidates.groupBy("key").agg(dense_windows.alias("places"))
    candidate_texts = lookup_join(
        texts, window_spans.filter(F.size("places") > 0), "key"
    )
    return candidate_texts.select("key", "places", _extract_words())


def _dense_windows(config: MatchConfig) -> Column:
    """Return windows (`length`, `start`) with at least `quota` of the sorted hit `positions`."""
    positions = F.col("positions")
    length = F.col("length")

    def get_window_starts(position: Column, index: Column) -> Column:
        """Return the starts of the dense windows whose first matching shingle is at `position`."""
        last_required = F.get(positions, index + F.col("quota") - 1)
        after_previous = F.coalesce(F.get(positions, index - 1) + 1, F.lit(0))
        min_start = F.greatest(
            last_required - (length - _width(config)), after_previous
        )
        is_dense = last_required.isNotNull() & (min_start <= position)
        return F.when(is_dense, F.sequence(min_start, position)).otherwise(F.array())

    return _window_structs(F.flatten(F.transform(positions, get_window_starts)))


def _window_structs(starts: Column) -> Column:
    return F.transform(starts, lambda start: F.struct("length", start.alias("start")))


def _chunk_windows(texts: DataFrame) -> DataFrame:
    """Split each text's `places` into bounded chunks, one per row, for tasks to process in turn.

    A document that lists a whole benchmark has a window at every word. With one row and a copy of
    `words` per window, memory use would be quadratic in the document length.
    """
    last_index = F.array_size("places") - 1

    def get_chunk(start: Column) -> Column:
        indices = F.sequence(start, F.least(start + _WINDOWS_PER_CHUNK - 1, last_index))
        return F.transform(indices, lambda index: F.col("places")[index])

    chunks = F.transform(
        F.sequence(F.lit(0), last_index, F.lit(_WINDOWS_PER_CHUNK)), get_chunk
    )
    return texts.select("key", "words", F.explode(chunks).alias("places"))


def _window_shingles(texts: DataFrame, key_col: str, config: MatchConfig) -> DataFrame:
    """Return one row per distinct `shingle` for each window in `places` that is within `words`."""

    def add_hashes(window: Column) -> Column:
        start, length = window["start"], window["length"]
        width = _width(config, length)
        last_pos = F.least(start + length, F.array_size("words")) - width
        hashes = F.transform(
            F.sequence(start, last_pos), lambda pos: _hash_shingle(pos, width, config)
        )
        in_bounds = start <= F.least(last_pos, _last_window_start(length))
        return window.withField("hashes", F.when(in_bounds, F.array_distinct(hashes)))

    windows = texts.select(key_col, F.inline(F.transform("places", add_hashes)))
    return windows.select(
        key_col, "length", "start", F.explode("hashes").alias("shingle")
    )


def _compute_fingerprints(
    shingles: DataFrame, key_cols: Sequence[str], vocabulary: _LookupTable
) -> DataFrame:
    """Return the weighted `shingles` and SimHash `fingerprint` of each window or item."""
    weighted = vocabulary.attach(shingles, "shingle", "weight", "left")
    shingle_struct = F.struct(
        "shingle", F.coalesce("weight", F.lit(_MAX_WEIGHT)).alias("weight")
    )
    grouped = weighted.groupBy(*key_cols).agg(
        F.collect_set(shingle_struct).alias("shingles")
    )
    return grouped.withColumn("fingerprint", _simhash(F.col("shingles")))


def _simhash(shingles: Column) -> Column:
    """Compute a SimHash, setting each bit by a weighted majority vote of the shingle hashes."""

    def append_bit(fingerprint: Column, bit: Column) -> Column:
        def add_vote(acc: Column, entry: Column) -> Column:
            return acc + entry["weight"] * (2 * F.getbit(entry["shingle"], bit) - 1)

        is_set = F.aggregate(shingles, F.lit(0).cast("bigint"), add_vote) > 0
        return F.shiftleft(fingerprint, 1).bitwiseOR(is_set.cast("bigint"))

    return F.aggregate(
        F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("bigint"), append_bit
    )


def _weighted_jaccard(left: Column, right: Column) -> Column:
    """Return the weight of the shingle sets' intersection divided by the weight of their union."""

    def compute_ratio(merged: Column) -> Column:
        intersection = F.filter(
            merged, lambda entry, index: entry == F.get(merged, index + 1)
        )
        return let(
            _array_sum(intersection["weight"]),
            lambda overlap: overlap / (_array_sum(merged["weight"]) - overlap),
        )

    return let(F.sort_array(F.concat(left, right)), compute_ratio)


def _explode_distinct_sizes(items: DataFrame, word_count: Column) -> Column:
    """Collect the distinct values of `word_count`, which has low cardinality, and explode them."""
    return F.explode(
        F.lit(items.agg(F.collect_set(word_count)).first()[0]).cast("array<int>")
    )


def _extract_words() -> Column:
    return evaluate_once(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)).alias(
        "words"
    )


def _width(config: MatchConfig, length: Column | str = "length") -> Column:
    """Return the number of words per shingle for items of the given `length`."""
    return F.least(length, F.lit(config.shingle_words))


def _hash_shingle(start: Column, width: Column, config: MatchConfig) -> Column:
    words = (
        F.when(width > i, F.col("words")[start + i])
        for i in range(config.shingle_words)
    )
    return F.xxhash64(*words)


def _last_window_start(length: Column) -> Column:
    return F.greatest(F.array_size("words") - length, F.lit(0))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
