import math
import random
import re
from collections import Counter

import pytest

from clickyield.llm import queries
from clickyield.llm.decontamination import (
    MatchConfig,
    find_benchmark_leaks,
    drop_contaminated,
)
from clickyield.llm.hamming_index import hamming_join
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows

TEMPLATE = "Answer the following question with one of the letters below"
BENCHMARK_ITEMS = [
    (1, generate_text(101, 14)),
    (2, generate_text(102, 70)),
    (3, generate_text(103, 70)),
    (4, "quux frobnicates xyzzy"),
    *((10 + n, f"{TEMPLATE} {generate_text(110 + n, 3)}") for n in range(6)),
]


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "changed" if n in positions else word for n, word in enumerate(text.split())
    )


def embed_passage(seed: int, passage: str) -> str:
    return f"{generate_text(seed, 30)} {passage} {generate_text(-seed - 1_000, 20)}"


CONTAMINATED_DOCS = {
    1: embed_passage(1, BENCHMARK_ITEMS[0][1]),
    2: BENCHMARK_ITEMS[1][1],
    3: embed_passage(3, BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n")),
    4: embed_passage(4, replace_words(BENCHMARK_ITEMS[2][1], 35)),
    5: " ".join(BENCHMARK_ITEMS[2][1].split()[5:]),
    6: f"{BENCHMARK_ITEMS[0][1]} {generate_text(6, 20)} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[4][1]}",
    7: embed_passage(7, "Quux frobnicates XYZZY!"),
}
CLEAN_DOCS = {
    20: generate_text(20, 90),
    21: embed_passage(21, replace_words(BENCHMARK_ITEMS[2][1], 15, 35, 55)),
    22: embed_passage(22, " ".join(BENCHMARK_ITEMS[1][1].split()[:35])),
    23: embed_passage(23, TEMPLATE),
    24: embed_passage(24, "xyzzy frobnicates quux"),
    25: "quux",
}


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def brute_force_best_windows(texts: dict[int, str]) -> list[tuple]:
    """Find leaks by comparing each item with every window of its length, without fingerprints."""

    def tokenize(text: str) -> list[str]:
        return re.findall(r"\w+", text.lower())

    def get_shingles(tokens: list[str], width: int) -> set[tuple]:
        return {tuple(tokens[n : n + width]) for n in range(len(tokens) - width + 1)}

    items = {item_id: tokenize(text) for item_id, text in BENCHMARK_ITEMS}
    shingle_counts = Counter(
        shingle
        for tokens in items.values()
        for shingle in get_shingles(tokens, min(len(tokens), 5))
    )

    def sum_weights(shingles: set[tuple]) -> int:
        idfs = (
            math.log1p(len(items) / max(shingle_counts[shingle], 1))
            for shingle in shingles
        )
        return sum(math.ceil(1_000 * (idf / math.log1p(len(items)))) for idf in idfs)

    matches = []
    for doc_id, doc_tokens in (
        (doc_id, tokenize(text)) for doc_id, text in texts.items()
    ):
        for item_id, item in items.items():
            width, starts = min(len(item), 5), range(
                max(len(doc_tokens) - len(item), 0) + 1
            )
            item_shingles = get_shingles(item, width)
            windows = [
                get_shingles(doc_tokens[start : start + len(item)], width)
                for start in starts
            ]
            scores = [
                sum_weights(window & item_shingles)
                / sum_weights(window | item_shingles)
                for window in windows
            ]
            if max(scores) >= 0.8:
                matches.append(
                    (doc_id, item_id, scores.index(max(scores)), max(scores))
                )
    return matches


@pytest.mark.parametrize("screen", [True, False])
def test_leaks_match_brute_force_reference(spark, screen):
    texts = CONTAMINATED_DOCS | CLEAN_DOCS
    docs_df = documents(spark, list(texts.items()))
    leaks_df = find_benchmark_leaks(
        docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS), MatchConfig(screen=screen)
    )
    expected = brute_force_best_windows(texts)
    assert rows(leaks_df, "doc_id", "item_id", "start", "similarity") == expected
    assert {doc_id for doc_id, *_ in expected} == set(CONTAMINATED_DOCS)


def test_duplicate_rows_do_not_inflate_similarity(spark):
    texts = CONTAMINATED_DOCS | CLEAN_DOCS
    leaks_df = find_benchmark_leaks(
        documents(spark, list(texts.items()) * 3),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert rows(
        leaks_df, "doc_id", "item_id", "start", "similarity"
    ) == brute_force_best_windows(texts)


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, generate_text(10_000 + n, 30)) for n in range(1_000)]
    docs_df = documents(spark, [(1, "\n".join(text for _, text in items))])
    leaks_df = find_benchmark_leaks(docs_df, make_benchmark_df(spark, items))
    assert rows(leaks_df, "item_id", "start", "similarity") == [
        (n, 30 * n, 1.0) for n, _ in items
    ]


@pytest.mark.parametrize("radius", [0, 5, 17])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    bit_flips = [
        rng.sample(range(64), rng.randint(radius // 2, radius + 1)) for _ in range(600)
    ]
    probes = {rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in bit_flips}

    def make_fingerprint_df(column, values):
        return make_df(
            spark, f"{column} bigint", [(value - 2**63,) for value in values]
        )

    index_df = make_fingerprint_df("indexed_fingerprint", indexed)
    matches_df = hamming_join(
        make_fingerprint_df("fingerprint", probes), index_df, radius
    )
    pairs = [
        (a - 2**63, b - 2**63, (a ^ b).bit_count()) for a in probes for b in indexed
    ]
    expected = sorted(pair for pair in pairs if pair[2] <= radius)
    assert (
        rows(matches_df, "fingerprint", "indexed_fingerprint", "distance") == expected
    )


def test_drops_only_contaminated_rows_without_broadcast_joins(spark, as_on_a_cluster):
    contaminated_rows = [
        (1, CONTAMINATED_DOCS[1]),
        (None, CONTAMINATED_DOCS[2]),
        (30, f"{generate_text(30, 20_000)} {BENCHMARK_ITEMS[0][1]}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + contaminated_rows + contaminated_rows)
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(spark, BENCHMARK_ITEMS[:2] * 2 + [(8, None), (9, "?!")])
    )
    expected_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert rows(drop_contaminated(docs_df, benchmark_df)) == rows(expected_df)


def test_returns_flag_for_every_edge_case_row(spark, odd_corpus):
    flags = rows(queries.contamination_flags(spark, odd_corpus))
    assert Counter(row[0] for row in flags) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert [row for row in flags if row[1:] != (False, 0, None, None)] == [
        (9, True, 1, None, 1.0)
    ]


def test_empty_corpus_and_benchmark_return_no_flags(spark, empty_corpus):
    assert (
        rows(queries.contamination_flags(spark, empty_corpus), "doc_id", "contaminated")
        == []
    )
