"""Size-bounded sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.batches import sanitize_text
from clickyield.operators.frames import union_all
from clickyield.scratch import materialize, scratch_scope

CLASSES = (0, 1)


@dataclass(frozen=True)
class SampleSize:
    """Per-class limits on the training sample. Scoring always covers every document."""

    documents: int = 3_000
    text_bytes: int = 16 * 1024 * 1024


@dataclass(frozen=True)
class TrainingExamples:
    """Distinct texts in a reproducible random order. `weights` restore the class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def folds(self, num_folds: int) -> list[np.ndarray]:
        """Return boolean masks that split the examples into `num_folds` stratified folds."""
        rank_in_class = np.where(
            self.labels, np.cumsum(self.labels), np.cumsum(~self.labels)
        )
        return [rank_in_class % num_folds == fold for fold in range(num_folds)]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, mod `num_folds`, is `fold`. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_examples(
    documents: DataFrame, labels: DataFrame, sample_size: SampleSize
) -> TrainingExamples:
    """Sample the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Sampling uses a hash of the id, so it does not depend on row order. Null or conflicting labels
    and empty texts are ignored. Duplicate texts count once, and an id with several texts uses the
    last one in sort order. Invalid UTF-8 is replaced.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    with scratch_scope():
        sampled = materialize(_sample_texts(documents, valid_labels, sample_size))
        text_sizes = sampled.select(
            "label", "lot", F.octet_length("text").alias("bytes")
        ).collect()
        capped = sampled.filter(
            F.col("lot")
            <= _sampling_cutoffs(text_sizes, sample_size.text_bytes)[F.col("label")]
        )
        table = capped.toArrow().sort_by("lot")
    y = table["label"].to_numpy()
    weights = np.array([class_counts[label] for label in y]) / np.bincount(y)[y]
    texts = table["text"].combine_chunks()
    return TrainingExamples(
        texts, y == 1, weights * len(weights) / max(weights.sum(), 1)
    )


def _sample_texts(
    documents: DataFrame, labels: DataFrame, sample_size: SampleSize
) -> DataFrame:
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("lot"))
    )
    sampled_labels = union_all(
        consistent_labels.filter(F.col("label") == label)
        .orderBy("lot")
        .limit(sample_size.documents)
        for label in CLASSES
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text").between(1, sample_size.text_bytes))
        .groupBy("label", "lot")
        .agg(F.max(sanitize_text("text")).alias("text"))
        .groupBy("label", "text")
        .agg(F.min("lot").alias("lot"))
    )


def _sampling_cutoffs(text_sizes: list, max_bytes: int) -> Column:
    """Return, per class, the largest id hash (`lot`) that keeps its texts within `max_bytes`."""
    total_bytes = dict.fromkeys(CLASSES, 0)
    cutoffs = dict.fromkeys(CLASSES)
    for label, id_hash, size in sorted(text_sizes):
        total_bytes[label] += size
        if total_bytes[label] <= max_bytes:
            cutoffs[label] = id_hash
    return F.array(*(F.lit(id_hash).cast("bigint") for id_hash in cutoffs.values()))
