import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from clickyield.llm import queries
from clickyield.llm.covering_lsh import covering_masks, find_hamming_edges
from clickyield.llm.near_dedup import drop_near_duplicates
from clickyield.operators.components import connected_components
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import make_df, rows

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints: set[int], radius: int) -> dict[int, frozenset]:
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) & ALL_BITS).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def make_near_duplicate_chain(first_id: int, count: int) -> list[tuple]:
    """Build texts that each differ from the previous one by a word, so the ends are dissimilar."""
    words = generate_text(first_id, 900).split()
    docs = []
    for n in range(count):
        words[n * 20] = f"edit{n}"
        docs.append((first_id + count - n, " ".join(words)))
    return docs


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    docs = (
        make_edge_case_rows()
        + make_near_duplicate_chain(100, 40)
        + [(200 + n, "Two words") for n in range(50)]
    )
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    groups = brute_force_groups({fp for _, fp in fingerprints}, 2)
    assert max(map(len, groups.values())) > 3

    def min_doc_id(fp: int) -> int | None:
        ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in groups[fp] and doc_id is not None
        )
        return min(ids, default=None)

    expected = Counter(
        (doc_id, f"{fp:016x}", min_doc_id(fp)) for doc_id, fp in fingerprints
    )
    result_df = queries.simhash_components(spark, write_corpus(tmp_path, docs))
    assert Counter(rows(result_df)) == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for fixed_bits in (0, covering_masks(radius)[-1]):
        masks = covering_masks(radius, fixed_bits)
        free_bits = [
            1 << position for position in range(64) if not fixed_bits >> position & 1
        ]
        for flipped_bits in map(sum, combinations(free_bits, radius)):
            assert any(mask & flipped_bits == 0 for mask in masks)
        assert len(masks) == 2 ** (radius + 1) - 1
        assert not free_bits or fixed_bits not in masks


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 512), (2, 4), (3, 24)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, bucket_limit):
    rng = random.Random(radius)
    centres = [0, ALL_BITS, rng.getrandbits(64)]
    flips = (rng.sample(range(64), rng.randint(2, 5)) for _ in range(900))
    fingerprints = {
        to_signed_int64(rng.choice(centres) ^ sum(1 << bit for bit in bits))
        for bits in flips
    }
    df = make_df(
        spark, "fingerprint bigint, label bigint", [(fp, fp) for fp in fingerprints]
    )
    components_df = connected_components(find_hamming_edges(df, radius, bucket_limit))
    groups = brute_force_groups(fingerprints, radius)
    expected = sorted(
        (fp, min(groups[fp])) for fp in fingerprints if len(groups[fp]) > 1
    )
    assert rows(components_df, "node", "label") == expected


def test_long_chain_and_large_star_each_form_one_component(spark, as_on_a_cluster):
    chain = [(n, n + 1, n + 7) for n in range(3_000)]
    star = [(-1, -n, n) for n in range(2, 3_000)]
    edges_df = make_df(
        spark, "node bigint, other bigint, label bigint", chain + star + star[:9]
    )
    actual = rows(connected_components(edges_df, edges_per_part=400))
    assert [node for node, _, _ in actual] == list(range(-2_999, 3_001))
    assert {(node < 0, label) for node, _, label in actual} == {(True, 2), (False, 7)}
    assert len({root for _, root, _ in actual}) == 2


def test_keeps_exactly_one_row_per_duplicate_group(spark, written):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    docs = [(7, first), (3, first.upper().replace("É", "é")), (None, first)]
    docs += [
        (5, second),
        (5, second),
        (None, third),
        (None, third),
        (9, None),
        (8, " "),
    ]
    input_df = with_conflicting_columns(documents(spark, docs))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [row[:2] for row in rows(deduplicated_df)] == [
        (None, third),
        docs[1],
        (5, second),
        (8, " "),
    ]
    assert not [
        plan for plan in written.values() if "NestedLoop" in plan or "Cartesian" in plan
    ]


def test_empty_corpus_has_no_components(spark, empty_corpus):
    result_df = queries.simhash_components(spark, empty_corpus)
    assert rows(result_df, "doc_id", "fingerprint", "component_id") == []
