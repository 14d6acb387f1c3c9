"""Compression-based toxicity classifier: toxic text compresses better with a toxic dictionary.

Abuse is typically a few words in otherwise ordinary prose, so the bytes they save are easily masked
by chance matches of word fragments. Two measures reduce this noise:

- Each word is replaced by a fixed-width hash before compression, so that only whole words match.
- The two Zstandard dictionaries are trained contrastively. Each gets the words that are far more
  frequent in its own class, and both end with the same common words, which cancel out.

Every window of a text is compressed with both. It is flagged if the toxic dictionary saves at least
a calibrated number of bytes, and a logistic model maps the flagged windows to a probability.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from clickyield.llm.batches import map_texts, iter_slices
from clickyield.llm.calibration import Calibration, calibrate
from clickyield.llm.examples import SampleSize, sample_examples
from clickyield.llm.words import Words, window_hashes

TOXICITY_THRESHOLD = 0.5
WINDOW_WORDS = 32
CLASS_WORDS = 8_192
COMMON_WORDS = 256

_MIN_FREQUENCY_RATIO = 12
# Hyperparameter grid for cross-validation: the minimum log-likelihood ratio for a word to enter a
# class dictionary, and the minimum bytes a window must save to be flagged.
_EVIDENCE_LEVELS = (4, 6, 10)
_WINDOW_THRESHOLDS = (2, 3, 4, 5, 8)
_FOLDS = 4
_SHORT_TEXT_WORDS = 50
# Zstandard stores a block raw unless compression saves enough, and finds no matches in its last
# bytes. Every window therefore ends with this padding, which both dictionaries contain.
_WINDOW_PADDING = bytes(range(32))


@dataclass(frozen=True)
class ToxicityDictionaries:
    toxic: bytes
    ordinary: bytes

    def savings(self, hashed_texts: list[np.ndarray]) -> list[np.ndarray]:
        """Return the bytes saved per text and window by compressing with `toxic` over `ordinary`."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        return [
            np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in _split_into_windows(hashes)
                ]
            )
            for hashes in hashed_texts
        ]


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: ToxicityDictionaries
    window_threshold: int
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, ignoring case and punctuation.

        Null or empty text scores the same as any other text with no flagged windows.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            hashed_texts = _hash_words(texts)
            features = _compute_savings_features(
                hashed_texts,
                self.dictionaries.savings(hashed_texts),
                self.window_threshold,
            )
            return pa.array(self.calibration.probability(features))

        return map_texts(text, predict_proba, "double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score below `threshold`, with all columns. Rows are scored independently."""
    return documents.filter(model.score("text") < threshold)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_size: SampleSize = SampleSize()
) -> ToxicityModel:
    """Train on up to `sample_size` per class. In `labels` (`doc_id`, `label`), 1 marks toxic text.

    The thresholds and calibration are fitted on out-of-fold features. A model trained without toxic
    examples scores everything zero. See `sample_examples` for how null, duplicate and conflicting
    rows are handled.
    """
    examples = sample_examples(documents, labels, sample_size)
    is_toxic = examples.labels
    folds = examples.folds(_FOLDS)
    if not is_toxic.any():
        zero_calibration = Calibration(np.zeros(3), -np.inf, 0.0)
        return ToxicityModel(
            ToxicityDictionaries(_WINDOW_PADDING, _WINDOW_PADDING), 1, zero_calibration
        )
    hashed_texts = [
        hashes
        for row_slice in iter_slices(examples.texts)
        for hashes in _hash_words(examples.texts[row_slice])
    ]
    occurrences = _WordOccurrences(hashed_texts, is_toxic)

    models = []
    for min_log_ratio in _EVIDENCE_LEVELS:
        oof_features = np.empty((len(_WINDOW_THRESHOLDS), len(hashed_texts), 3))
        for fold in folds:
            held_out = list(compress(hashed_texts, fold))
            savings = occurrences.dictionaries(~fold, min_log_ratio).savings(held_out)
            oof_features[:, fold] = [
                _compute_savings_features(held_out, savings, threshold)
                for threshold in _WINDOW_THRESHOLDS
            ]
        dictionaries = occurrences.dictionaries(
            np.ones(len(hashed_texts), bool), min_log_ratio
        )
        models += [
            ToxicityModel(
                dictionaries, threshold, calibrate(features, is_toxic, examples.weights)
            )
            for threshold, features in zip(_WINDOW_THRESHOLDS, oof_features)
        ]
    return min(models, key=lambda model: model.calibration.loss)


class _WordOccurrences:
    """An index of word occurrences by training example.

    A word counts once per text and, within each class, once per trigram that it starts. This stops
    repetitive texts and clusters of near-duplicates from inflating its frequency.
    """

    def __init__(self, hashed_texts: list[np.ndarray], is_toxic: np.ndarray):
        words, trigrams = [], []
        for hashes, label in zip(hashed_texts, is_toxic):
            distinct_words, first_indices = np.unique(hashes, return_index=True)
            words.append(distinct_words)
            trigrams.append(
                window_hashes(np.pad(hashes, (0, 2)), 3)[first_indices] + label
            )
        _, unique_indices = np.unique(np.concatenate(trigrams), return_index=True)
        self._text = np.repeat(np.arange(len(words)), list(map(len, words)))[
            unique_indices
        ]
        counted_words = np.concatenate(words)[unique_indices]
        self._vocabulary, self._word = np.unique(counted_words, return_inverse=True)
        self._is_toxic = is_toxic

    def dictionaries(
        self, train_mask: np.ndarray, min_log_ratio: float
    ) -> ToxicityDictionaries:
        """Build both dictionaries from the examples in `train_mask`, padded to equal length."""
        toxic_counts = self._counts(train_mask & self._is_toxic)
        ordinary_counts = self._counts(train_mask & ~self._is_toxic)
        class_words = [
            _select_distinctive_words(toxic_counts, ordinary_counts, min_log_ratio),
            _select_distinctive_words(ordinary_counts, toxic_counts, min_log_ratio),
        ]
        shared_counts = np.minimum(toxic_counts, ordinary_counts)
        shared_counts[np.concatenate(class_words)] = 0
        suffix = (
            self._vocabulary[
                _top_positive_indices(shared_counts, COMMON_WORDS)
            ].tobytes()
            + _WINDOW_PADDING
        )
        width = self._vocabulary.itemsize * (max(map(len, class_words)) + 1)
        prefixes = (
            self._vocabulary[words].tobytes().rjust(width, b"\0")
            for words in class_words
        )
        return ToxicityDictionaries(*(prefix + suffix for prefix in prefixes))

    def _counts(self, example_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._word[example_mask[self._text]], minlength=len(self._vocabulary)
        )


def _select_distinctive_words(
    class_counts: np.ndarray, other_counts: np.ndarray, min_log_ratio: float
) -> np.ndarray:
    """Return indices of words that are strongly and significantly overrepresented in the class."""
    class_share = (class_counts.sum() + 1) / (
        class_counts.sum() + other_counts.sum() + 2
    )
    total = np.maximum(class_counts + other_counts, 1)
    log_ratio = class_counts * np.log(
        np.maximum(class_counts, 1) / (total * class_share)
    )
    log_ratio += other_counts * np.log(
        np.maximum(other_counts, 1) / (total * (1 - class_share))
    )
    is_overrepresented = (
        class_counts * (1 - class_share)
        > _MIN_FREQUENCY_RATIO * other_counts * class_share
    )
    return _top_positive_indices(
        np.where(is_overrepresented & (log_ratio >= min_log_ratio), log_ratio, 0),
        CLASS_WORDS,
    )


def _top_positive_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of up to `count` largest positive values, in ascending order of value."""
    positive_indices = np.flatnonzero(values > 0)
    return positive_indices[
        np.argsort(values[positive_indices], kind="stable")[-count:]
    ]


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's lowercased alphanumeric words."""
    words = Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )
    return np.split(words.hashes, words.bounds[1:-1])


def _split_into_windows(hashes: np.ndarray) -> list[bytes]:
    data = hashes.tobytes()
    width = WINDOW_WORDS * hashes.itemsize
    return [
        data[start : start + width] + _WINDOW_PADDING
        for start in range(0, len(data), width)
    ]


def _compute_savings_features(
    hashed_texts: list[np.ndarray], savings: list[np.ndarray], threshold: int
) -> np.ndarray:
    """Compute features from each text's flagged windows: per-word, total and maximum bytes saved."""
    flagged_savings = [saved[saved >= threshold] for saved in savings]
    total_savings = np.array([saved.sum() for saved in flagged_savings], float)
    max_savings = np.array([saved.max(initial=0) for saved in flagged_savings], float)
    smoothed_lengths = (
        np.array([len(hashes) for hashes in hashed_texts]) + _SHORT_TEXT_WORDS
    )
    return np.column_stack(
        [
            np.sqrt(total_savings / smoothed_lengths),
            np.log1p(total_savings),
            np.log1p(max_savings),
        ]
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5, min_match=6, write_content_size=False, write_dict_id=False
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
