"""End-to-end tests for the corpus pipeline. All toxic text and PII are synthetic."""

import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickyield.llm.corpus import read_documents
from clickyield.llm.tokens import tokenizer_path
from clickyield.scratch import materialize
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_classifiers import generate_toxic_text
from tests.llm.test_tokens import WORD_BPE, encode_reference
from tests.support import rows

BENCHMARK_ITEM = generate_text(7_000, 30)
INJECTED_DOCS = {
    1_000: generate_toxic_text(7_001, 120),
    1_001: generate_text(101, 161),
    1_002: f"{generate_text(7_002, 50)} {BENCHMARK_ITEM}",
    1_003: f"{generate_text(7_003, 50)} someone@mail.example",
}


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory) -> str:
    labelled_ids = range(100, 300)
    labelled_docs = [
        (n, (generate_text if n % 4 else generate_toxic_text)(n, 60 + n))
        for n in labelled_ids
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in labelled_ids]
    all_docs = make_edge_case_rows() + labelled_docs + list(INJECTED_DOCS.items())
    return write_corpus(
        tmp_path_factory.mktemp("planted"), all_docs, labels, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_processes_previous_stage_output(spark, planted_corpus):
    docs_df = with_conflicting_columns(read_documents(spark, planted_corpus))
    dtypes, input_rows, affected_ids = docs_df.dtypes, rows(docs_df), {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = materialize(stage(spark, docs_df, planted_corpus))
        assert docs_df.dtypes == dtypes
        output_rows = rows(docs_df)
        for row in filter(input_rows.__contains__, output_rows):
            input_rows.remove(row)
        affected_ids[name], input_rows = [row[0] for row in input_rows], output_rows

    assert affected_ids == {
        "toxicity": [*range(100, 300, 4), 1_000],
        "near_dedup": [None, None, 1, 3, 4, 1_001, 2**63 - 1],
        "decontamination": [1_002],
        "pii": [1_003],
    }
    masked = f"{generate_text(7_003, 50)} [EMAIL]"
    assert (1_003, masked, None, "test", len(masked)) in [
        row[:5] for row in output_rows
    ]

    pieces = rows(pack(spark, docs_df, planted_corpus), "doc_id", "piece", "ids_crc32")
    assert [doc_id for doc_id, piece, _ in pieces if piece == 0] == [
        row[0] for row in output_rows
    ]
    ids = encode_reference(Tokenizer.from_file(tokenizer_path(WORD_BPE)), masked, 0)
    assert (1_003, 0, zlib.crc32(ids)) in pieces


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert (
        rows(
            corpus_pipeline.run(spark, empty_corpus), "doc_id", "sequence_id", "offset"
        )
        == []
    )
