"""Compression-based quality scoring: good text compresses better with a dictionary of good text.

One Zstandard dictionary is trained on good examples and one on bad ones. Each text is compressed
with both, in short blocks, because in a long frame back-references outweigh any dictionary.
A logistic regression maps the size difference per byte of text to a probability. It also uses the
compression ratio and the shortness of the text as features, since both reduce the difference.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from clickyield.llm.batches import map_texts
from clickyield.llm.calibration import Calibration, calibrate
from clickyield.llm.examples import SampleSize, sample_examples

BLOCK_BYTES = 512
DICTIONARY_BYTES = 64 * 1024

_COMPRESSION_LEVEL = 3
_FOLDS = 3
_SHORT_TEXT_BYTES = 64
_MIN_TRAINING_BLOCKS = 16


@dataclass(frozen=True)
class QualityDictionaries:
    good: bytes
    bad: bytes

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return size-normalized features: bytes `good` saves, best compressed size, shortness."""
        good_compressor = _build_compressor(self.good)
        bad_compressor = _build_compressor(self.bad)
        features = np.empty((len(texts), 3))
        for row, text in enumerate(_as_bytes(texts)):
            blocks = _split_into_blocks(text)
            good_size = sum(map(len, map(good_compressor.compress, blocks)))
            bad_size = sum(map(len, map(bad_compressor.compress, blocks)))
            features[row] = (
                bad_size - good_size,
                min(good_size, bad_size),
                _SHORT_TEXT_BYTES,
            )
            features[row] /= len(text) + _SHORT_TEXT_BYTES
        return features


@dataclass(frozen=True)
class QualityModel:
    dictionaries: QualityDictionaries
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null text is scored as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration.probability(self.dictionaries.measure(texts))
            )

        return map_texts(text, predict_proba, "double")


def train_quality_model(
    documents: DataFrame, labels: DataFrame, sample_size: SampleSize = SampleSize()
) -> QualityModel:
    """Train on up to `sample_size` per class. In `labels` (`doc_id`, `label`), 1 marks good text.

    The calibration is fitted on out-of-fold features.
    With no labels every score is 0.5; with a single class, scores are biased towards that class.
    See `sample_examples` for how null, duplicate and conflicting rows are handled.
    """
    examples = sample_examples(documents, labels, sample_size)
    features = np.empty((len(examples.labels), 3))
    for holdout in examples.folds(_FOLDS):
        fold_dicts = _train_dictionaries(
            examples.texts.filter(~holdout), examples.labels[~holdout]
        )
        features[holdout] = fold_dicts.measure(examples.texts.filter(holdout))
    return QualityModel(
        _train_dictionaries(examples.texts, examples.labels),
        calibrate(features, examples.labels, examples.weights),
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split the text into evenly sized blocks of at most `BLOCK_BYTES`."""
    count = -(-len(text) // BLOCK_BYTES)
    return [
        text[i * len(text) // count : (i + 1) * len(text) // count]
        for i in range(count)
    ]


def _train_dictionaries(texts: pa.Array, is_good: np.ndarray) -> QualityDictionaries:
    return QualityDictionaries(
        _train_dictionary(texts.filter(is_good)),
        _train_dictionary(texts.filter(~is_good)),
    )


def _train_dictionary(texts: pa.Array) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw texts if there is too little data."""
    blocks = [block for text in _as_bytes(texts) for block in _split_into_blocks(text)]
    if sum(map(len, blocks)) < _MIN_TRAINING_BLOCKS * BLOCK_BYTES:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
