import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clickyield.llm import packing, queries
from clickyield.llm.tokens import tokenize, tokenizer_path
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.llm.test_tokens import WORD_BPE, encode_reference
from tests.support import make_df, rows


def sequence_sizes(packed_pieces: list) -> list[int]:
    """Return each sequence's token count, asserting its pieces are contiguous from offset 0."""
    token_counts = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return list(token_counts.values())


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng = random.Random(5)
    lengths = [rng.randint(1, 20) for _ in range(400)]
    bin_ids, offsets = packing.pack_sum_of_squares(lengths, 20, free_bins=len(lengths))
    gaps = {}
    for item, (length, bin_id, offset) in enumerate(zip(lengths, bin_ids, offsets)):
        free_space = gaps | {item: 20}
        candidates = {
            key: gaps | {key: gap - length}
            for key, gap in free_space.items()
            if gap >= length
        }
        assert offset == 20 - free_space[bin_id]
        gaps = candidates[bin_id]
        assert sum_of_squares(gaps.values()) == min(
            sum_of_squares(candidate.values()) for candidate in candidates.values()
        )


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus", "generated_tables"])
def test_packs_each_token_once_with_near_optimal_sequence_count(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    expected = Counter()
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = encode_reference(tokenizer, row["text"], 0)
        for piece, start in enumerate(range(0, len(ids) // 4, 2048)):
            chunk = ids[4 * start : 4 * (start + 2048)]
            expected[
                row["doc_id"], piece, start, len(chunk) // 4, zlib.crc32(chunk)
            ] += 1
    result_df = queries.packed_pieces(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    packed_pieces = result_df.collect()
    assert Counter(tuple(piece)[:5] for piece in packed_pieces) == expected
    sizes = sequence_sizes(packed_pieces)
    assert max(sizes, default=0) <= 2048
    assert len(sizes) <= 1.002 * sum(sizes) / 2048 + 1


def test_multi_group_packing_is_near_optimal_and_order_independent(spark):
    rng = random.Random(6)
    pieces = [(n, 0, 25 if n % 3 == 0 else rng.randint(1, 64)) for n in range(6_000)]

    def pack(piece_rows):
        pieces_df = make_df(
            spark, "doc_id bigint, piece int, length bigint", piece_rows
        )
        return packing.pack_pieces(
            pieces_df, capacity=100, pieces_per_group=1_000
        ).collect()

    packed_pieces = pack(pieces)
    sizes = sequence_sizes(packed_pieces)
    assert max(sizes) == 100 and len(sizes) <= 1.005 * sum(sizes) / 100
    assert sorted(pack(pieces[::-1])) == sorted(packed_pieces)


def test_assembled_sequences_preserve_document_tokens(spark):
    docs = [(1, generate_text(1, 5)), (2, "x " * 31), (3, "y " * 32), (None, None)]
    docs_df = with_conflicting_columns(documents(spark, docs))
    pieces_df = packing.split_into_pieces(
        tokenize(docs_df, tokenizer_path(WORD_BPE), 0), 32
    )
    sequences_df = packing.assemble_sequences(packing.pack_pieces(pieces_df, 32))
    chunks = defaultdict(list)
    for _, ids, doc_ids, lengths in rows(sequences_df):
        for doc_id, length in zip(doc_ids, lengths):
            chunks[doc_id].append(ids[: 4 * length])
            ids = ids[4 * length :]
        assert not ids
    assert [len(chunks[doc_id]) for doc_id, _ in docs] == [1, 1, 2, 1]
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    for doc_id, text in docs:
        assert b"".join(sorted(chunks[doc_id], key=len)[::-1]) == encode_reference(
            tokenizer, text, 0
        )
