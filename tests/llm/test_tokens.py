"""Tests for tokenization, Huffman coding and token files, using `tokenizers` as the reference."""

import heapq
import json
import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickyield.llm import queries
from clickyield.llm.huffman import BLOCK_TOKENS, HuffmanCode, limited_code_lengths
from clickyield.llm.token_files import read_token_files, write_token_files
from clickyield.llm.tokens import CachingEncoder, tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"aZ1 \n\t\r\x0b\x1c\x00.,'!<|>_éßΣİ東\x85\xa0\u1680\u2003\u2028\u3000\u0301\u0338\U0001f697",
    *["  ", "'s", "'LL", "Twelveletter", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), min_size=150
)


def read_tokenizer_definition(name: str) -> str:
    return Path(tokenizer_path(name)).read_text(encoding="utf-8")


def encode_reference(tokenizer: Tokenizer, text: str | None, end_id: int) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4").tobytes()


def encode_cached(
    encoder: CachingEncoder, texts: list[str], end_id: int
) -> list[bytes]:
    ids, offsets = encoder.encode(pa.array(texts), end_id)
    return [chunk.astype("<u4").tobytes() for chunk in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@given(texts=TEXTS)
def test_cached_encoding_matches_reference(name, texts):
    encoder = CachingEncoder(read_tokenizer_definition(name), 50)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    expected = [encode_reference(tokenizer, text, 7) for text in texts]
    for _ in range(2):
        assert encode_cached(encoder, texts, 7) == expected


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_all_edge_case_fragment_triples_match_reference(name):
    texts = list(map("".join, product(TEXT_FRAGMENTS, repeat=3)))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    actual = encode_cached(
        CachingEncoder(read_tokenizer_definition(name), 20_000), texts, 0
    )
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != encode_reference(tokenizer, text, 0)
    ] == []


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_repeated_word_is_tokenized_once(monkeypatch, name):
    requested_fragments = []
    original_encode = CachingEncoder._fragment_ids

    def encode_spy(encoder, fragments):
        requested_fragments.extend(fragments.to_pylist())
        return original_encode(encoder, fragments)

    monkeypatch.setattr(CachingEncoder, "_fragment_ids", encode_spy)
    encode_cached(
        CachingEncoder(read_tokenizer_definition(name)),
        ["Say it, say it.", "Say it"],
        0,
    )
    assert sorted(requested_fragments) == [" it", " say", ",", ".", "Say"]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer_definition(BYTE_BPE))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoded = encode_cached(
        CachingEncoder(json.dumps(definition)), ["one, two\nthree."], 0
    )
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    assert encoded == [encode_reference(tokenizer, "one, two\nthree.", 0)]


@pytest.mark.parametrize("limit", [3, 4, 6])
def test_length_limited_prefix_code_is_optimal(limit):
    counts = np.array([1, 0, 1, 2, 3, 8, 21, 21])
    lengths = limited_code_lengths(counts, limit)
    candidates = np.array(list(product(range(1, limit + 1), repeat=7)))
    valid = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths @ counts == (valid @ counts[counts > 0]).min()
    assert lengths[1] == 0 and lengths.max() <= limit
    assert (0.5 ** lengths[counts > 0]).sum() == 1


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 1_000, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    assert limited_code_lengths(counts, 24) @ counts == cost
    with pytest.raises(ValueError, match="at most 8 bits"):
        limited_code_lengths(counts, 8)


def test_canonical_codes_are_ordered_by_length_then_id():
    data, offsets, _ = HuffmanCode(np.array([2, 1, 3, 3])).encode(
        np.arange(4), np.array([4])
    )
    assert (
        "".join(f"{byte:08b}" for byte in data[: offsets[-1]])
        == "100110111" + "0000000"
    )


@pytest.mark.parametrize(
    ("vocabulary", "limit"), [(1, 18), (2, 1), (40, 24), (3_000, 12)]
)
def test_documents_and_single_blocks_round_trip(vocabulary, limit):
    sizes = np.array([3 * BLOCK_TOKENS + 5, 1, BLOCK_TOKENS, BLOCK_TOKENS + 1, 2])
    ids = np.random.default_rng(limit).integers(0, vocabulary, sizes.sum())
    code = HuffmanCode(limited_code_lengths(2 ** (np.arange(vocabulary) % 40), limit))
    data, offsets, checkpoints = code.encode(ids, sizes)
    assert code.decode(data, offsets, checkpoints, sizes).tolist() == ids.tolist()
    third_block = code.decode_blocks(data, checkpoints[2:3], np.array([BLOCK_TOKENS]))
    assert third_block.tolist() == ids[2 * BLOCK_TOKENS : 3 * BLOCK_TOKENS].tolist()


def test_edge_case_rows_round_trip_through_sorted_token_files(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    output_dir = tmp_path / "tokens"
    write_token_files(docs_df, tokenizer_path(BYTE_BPE), 2, str(output_dir))
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTE_BPE))
    expected = Counter(
        (doc_id, encode_reference(tokenizer, text, 2))
        for doc_id, text in make_edge_case_rows()
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == expected
    sizes = [len(row.ids) // 4 for row in actual]
    assert [row.start for row in actual] == list(accumulate([0, *sizes[:-1]]))

    stored = pa.concat_tables(
        map(pq.read_table, sorted(output_dir.glob("documents/*.parquet")))
    )
    sorted_ids = (
        sorted(doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None)
        + [None] * 3
    )
    assert stored["doc_id"].to_pylist() == [row.doc_id for row in actual] == sorted_ids
    assert sum(map(len, stored["payload"].to_pylist())) < sum(sizes)


def test_generated_corpus_digests_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTE_BPE))
    expected, start = [], 0
    for row in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = encode_reference(tokenizer, row["text"], 2)
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert rows(queries.token_file_digests(spark, data_dir)) == expected


def test_empty_corpus_writes_readable_empty_files(spark, empty_corpus):
    digests_df = queries.token_file_digests(spark, empty_corpus)
    assert rows(digests_df, "doc_id", "start", "n_tokens", "ids_crc32") == []
