"""Tests for the two compression classifiers and training sampling. The insults are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickyield.llm import queries
from clickyield.llm.calibration import calibrate
from clickyield.llm.compression_quality import train_quality_model
from clickyield.llm.examples import SampleSize, sample_examples
from clickyield.llm.toxicity import drop_toxic, train_toxicity_model
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    compute_confusion_matrix,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, rows

INSULTS = ["blockhead", "nitwit", "dolt", "numskull"]
SCORING_CASES = [
    (queries.quality_scores, 4, 2, 0.7),
    (queries.toxicity_scores, 5, 0, 0.5),
]


def generate_toxic_text(seed: int, length: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, length).split()
    for position in rng.sample(range(length), max(2, length // 25)):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def labels(spark, pairs):
    return make_df(spark, "doc_id bigint, label int", list(pairs))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        (n, (generate_text if n % 4 else generate_toxic_text)(n, 60 + n))
        for n in range(240)
    ]
    labels_df = labels(spark, ((n, int(n % 4 == 0)) for n in range(240)))
    return train_toxicity_model(documents(spark, texts), labels_df)


def test_sample_is_bounded_deterministic_and_weighted(spark):
    texts = [(n, f"text {n:04d}") for n in range(400)]
    labels_df = labels(spark, ((n, int(n % 4 == 0)) for n in range(400)))
    sample = sample_examples(
        documents(spark, texts), labels_df, SampleSize(documents=20)
    )
    assert np.bincount(sample.labels).tolist() == [20, 20]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.25)
    smaller_sample = sample_examples(
        documents(spark, texts[::-1]), labels_df, SampleSize(20, text_bytes=95)
    )
    assert np.bincount(smaller_sample.labels).tolist() == [10, 10]
    assert set(smaller_sample.texts.to_pylist()) < set(sample.texts.to_pylist())


def test_sample_excludes_invalid_rows(spark):
    texts = [
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        (5, None),
        (6, ""),
        (None, "e"),
    ]
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 0),
        (6, 0),
        (None, 0),
        (9, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    sample = sample_examples(docs_df, labels(spark, label_rows), SampleSize())
    assert (sample.texts.to_pylist(), sample.labels.tolist()) == (["b"], [True])


def test_calibration_recovers_known_logistic_curve():
    rng = np.random.default_rng(3)
    raw_scores = rng.normal(5, 2, (20_000, 1))
    targets = rng.random(len(raw_scores)) < 1 / (1 + np.exp(6 - raw_scores[:, 0]))
    curve = calibrate(raw_scores, targets, np.ones(len(raw_scores)))
    expected = pytest.approx([0.119, 0.5, 0.881], abs=0.02)
    assert curve.probability(np.array([[4.0], [6.0], [8.0]])) == expected


def test_detects_toxic_words_regardless_of_position_case_or_punctuation(
    spark, toxicity_model
):
    texts = {
        "plain": generate_toxic_text(1_000, 100),
        "shouted": generate_toxic_text(1_001, 100).upper().replace(" ", "!!"),
        "only at the very end": f"{generate_text(1_002, 3_000)} {generate_toxic_text(1_003, 300)}",
        "clean": generate_text(1_004, 100),
        "long and clean": generate_text(1_005, 30_000),
        "harmless look-alikes": f"{generate_text(1_006, 60)} blockheads doltish nitwi anumskull",
    }
    docs_df = make_df(spark, "name string, text string", list(texts.items()))
    non_toxic_names = {
        name for (name,) in rows(drop_toxic(docs_df, toxicity_model), "name")
    }
    assert non_toxic_names == {"clean", "long and clean", "harmless look-alikes"}


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, toxicity_model):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert rows(drop_toxic(docs_df, toxicity_model)) == rows(docs_df)


def test_quality_score_uses_full_text(spark):
    def generate_junk_text(seed: int, length: int) -> str:
        return generate_text(seed, length).upper().replace(" ", "$$$ ")

    texts = [
        (n, (generate_text if n % 3 else generate_junk_text)(n, 80 + n))
        for n in range(150)
    ]
    labels_df = labels(spark, ((n, int(n % 3 > 0)) for n in range(150)))
    model = train_quality_model(
        with_conflicting_columns(documents(spark, texts)), labels_df
    )
    test_texts = [
        generate_text(500, 100),
        generate_text(501, 20_000),
        generate_junk_text(502, 100),
    ]
    test_texts.append(generate_text(503, 200) + generate_junk_text(504, 9_000))
    scored_df = documents(spark, list(enumerate(test_texts))).select(
        "doc_id", model.score("text")
    )
    assert [score > 0.7 for _, score in rows(scored_df)] == [True, True, False, False]


@pytest.mark.parametrize(("query", "folds", "fold", "threshold"), SCORING_CASES)
def test_scores_every_edge_case_row(spark, odd_corpus, query, folds, fold, threshold):
    result = query(spark, odd_corpus).collect()
    assert len(result) == len(make_edge_case_rows())
    for doc_id, held_out, score, predicted in result:
        assert held_out == (
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % folds == fold
        )
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    assert len({row.score for row in result if row.doc_id in (2, 3)}) == 1


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_empty_corpus_returns_no_scores(spark, empty_corpus, query):
    assert (
        rows(query(spark, empty_corpus), "doc_id", "held_out", "score", "predicted")
        == []
    )


@pytest.mark.parametrize(
    ("query", "folds", "fold"), [case[:3] for case in SCORING_CASES]
)
def test_held_out_labels_are_excluded_from_training(
    spark, tmp_path, query, folds, fold
):
    held_out_ids = [n for n in range(200) if zlib.crc32(b"%d" % n) % folds == fold]
    texts = [
        (n, generate_toxic_text(n, 90) if n % 2 else generate_text(n, 90))
        for n in held_out_ids
    ]
    data_dir = write_corpus(tmp_path, texts, [(n, n % 2, n % 2) for n in held_out_ids])
    assert query(spark, data_dir).select(F.count_distinct("score")).first()[0] == 1


@pytest.mark.parametrize(
    ("query", "label", "least_found"),
    [
        (queries.quality_scores, "quality", (0.95, 0.98)),
        (queries.toxicity_scores, "toxic", (0.99, 0.9)),
    ],
)
def test_held_out_recall_per_class(spark, data_root, query, label, least_found):
    data_dir = f"{data_root}/sf0.1"
    matrix = compute_confusion_matrix(
        query(spark, data_dir).filter("held_out"), data_dir, label, "predicted"
    )
    for actual, min_recall in enumerate(least_found):
        assert (
            matrix[actual, actual]
            >= min_recall * (matrix[actual, 0] + matrix[actual, 1])
            > 0
        )
