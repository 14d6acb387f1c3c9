import random
from collections import Counter

import pyarrow as pa
import pytest

from clickyield.llm import queries, queries_sql, substring_dedup
from clickyield.llm.substring_dedup import (
    find_longest_repeats,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, rows


def reference_substring_dedup(docs: list[tuple], length: int) -> Counter:
    def sliding_windows(words: list[str]):
        return enumerate(
            tuple(words[n : n + length]) for n in range(len(words) - length + 1)
        )

    min_doc_ids = {}
    for doc_id, text in sorted(
        (key, text or "") for key, text in docs if key is not None
    ):
        for _, window in sliding_windows(split_words(text)):
            min_doc_ids.setdefault(window, doc_id)
    result = Counter()
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start, window in sliding_windows(words):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + length))
        kept_words = tuple(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), kept_words] += 1
    return result


def make_overlapping_docs(count: int) -> list[tuple]:
    """Build documents with overlapping spans of one source, both under and over 50 words long."""
    rng = random.Random(8)
    source = generate_text(900, 400).split()
    docs = []
    for n in range(count):
        parts = [generate_text(1_000 + n, rng.randrange(20))]
        for _ in range(rng.randrange(4)):
            start = rng.randrange(300)
            parts += source[start : start + rng.choice([13, 26, 49, 50, 51, 99])]
        docs.append(
            (100 + rng.randrange(count), rng.choice([" ", "\n", "  "]).join(parts))
        )
    return docs


def make_repetitive_docs(count: int) -> list[tuple]:
    """Build documents that repeat short patterns, shared passages and passages unique to them."""
    rng = random.Random(3)
    shared_passage = generate_text(903, 55)
    docs = []
    for n in range(count):
        passages = [
            "tick tock " * 40,
            "one two three " * 30,
            shared_passage,
            generate_text(2_000 + n, 60),
        ]
        parts = [f"{rng.choice(passages)} gap{n}-{position}" for position in range(5)]
        docs.append((600 + n, " ".join(parts)))
    return docs + docs[:2]


@pytest.mark.parametrize(("length", "seed_words"), [(50, 13), (7, 1), (20, 64)])
def test_passage_removal_matches_brute_force(spark, length, seed_words):
    docs = (
        make_edge_case_rows()
        + make_overlapping_docs(150)
        + [(500 + n, "again " * (45 + n)) for n in range(9)]
    )
    docs += make_repetitive_docs(12)
    input_df = with_conflicting_columns(documents(spark, docs))
    result_rows = rows(remove_repeated_passages(input_df, length, seed_words))
    actual = Counter(
        (*counts, tuple(split_words(kept_text))) for *counts, kept_text in result_rows
    )
    assert actual == reference_substring_dedup(docs, length)


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus", "generated_tables"])
def test_digests_match_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    actual = rows(queries.repeated_passage_removal(spark, data_dir))
    assert Counter(actual) == Counter(
        fetch_sql_rows(data_dir, queries_sql.REPEATED_PASSAGE_REMOVAL)
    )


def test_preserves_whitespace_and_shuffles_text_once(spark, tmp_path, as_on_a_cluster):
    docs = [(1, " a b\tc d\n"), (2, "First line\nb  c d\nLast\tline\n")]
    documents(spark, docs).write.parquet(str(tmp_path / "documents"))
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "documents")), 3, 1
    )
    assert rows(deduplicated_df) == [
        (1, 4, 0, " a b\tc d\n"),
        (2, 7, 3, "First line\nLast\tline\n"),
    ]
    final_plan = get_physical_plan(deduplicated_df).partition("== Initial Plan ==")[0]
    # Each of the three levels needs two shuffles: one for the probes and one for their results.
    assert (final_plan.count("- Exchange"), final_plan.count("ReusedExchange")) == (
        3 * 2 + 1,
        2,
    )


def test_pre_aggregation_emits_at_most_two_probes_per_window():
    keys = [{"doc_id": doc_id, "text_hash": 0} for doc_id in range(5)]
    batch = pa.record_batch({"key": keys, "text": ["tick tock " * 5_000] * len(keys)})
    probes = substring_dedup._pre_aggregate_probes(
        substring_dedup._build_probes(batch, 50, 50, 50)
    )
    probe_counts = Counter(
        pa.Table.from_batches(probes)["window"].drop_null().to_pylist()
    )
    assert sorted(probe_counts.values()) == [2, 2]


def test_window_size_doubles_until_no_repeats_remain(spark):
    source = generate_text(901, 300).split()
    docs = [(0, " ".join(source)), (9, generate_text(902, 100))]
    docs += [
        (size, " ".join(source[5 : 5 + size])) for size in (19, 20, 39, 40, 79, 170)
    ]
    docs += [
        (200, "tick tock " * 45),
        (201, "tick tock " * 300),
        (202, "ding dong " * 99),
    ]
    actual = rows(
        find_longest_repeats(documents(spark, docs), passage_words=20, seed_words=10)
    )
    assert dict(actual) == {
        0: 160,
        20: 20,
        39: 20,
        40: 40,
        79: 40,
        170: 160,
        200: 80,
        201: 80,
    }
    assert len(actual) == 8
