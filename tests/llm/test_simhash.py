"""Test SimHash duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.comparison import assert_rows_equal
from tests.llm.made_up import (
    documents,
    mutate_text,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.made_up import create_df
from tillroll.llm import queries, simhash

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def all_near_pairs(fingerprints, radius: int):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in hashed_rows]
    components = reference_components(fingerprints, all_near_pairs(fingerprints, 3))
    rows_with_id = [row for row in hashed_rows if row[0] is not None]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (n for n, other in rows_with_id if other in components[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for fixed_bits in (0, simhash.build_covering_masks(radius)[0]):
        masks = simhash.build_covering_masks(radius, fixed_bits)
        free_bits = [
            1 << position for position in range(64) if not fixed_bits >> position & 1
        ]
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("radius", range(simhash.MAX_RADIUS + 1))
def test_masks_have_enough_bits_to_limit_bucket_collisions(radius):
    assert (
        min(
            (mask & UINT64_MASK).bit_count()
            for mask in simhash.build_covering_masks(radius)
        )
        >= 20
    )


@pytest.mark.parametrize("bucket_size", [8, 512])
def test_splitting_oversized_buckets_preserves_connected_components(spark, bucket_size):
    rng = random.Random(0)
    fingerprints = {
        centre
        ^ sum(1 << position for position in rng.sample(range(63), rng.randint(1, 5)))
        for centre in (-77, 2**40)
        for _ in range(150)
    }
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = simhash.find_near_duplicate_edges(fingerprints_df, 3, bucket_size).collect()
    expected = reference_components(fingerprints, all_near_pairs(fingerprints, 3))
    assert (
        reference_components(fingerprints, edges) == expected
        and 10 < len(set(expected.values())) < 200
    )


def test_near_duplicates_and_edge_cases_match_reference(spark):
    base_text = generate_text(0, 3_000)
    rows = [
        *enumerate(mutate_text(base_text, 1_400 - 9 * n, n) for n in range(12)),
        (50, base_text.upper()),
    ]
    rows += make_edge_case_documents()
    groups = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    assert_rows_equal(
        [
            (doc_id, fingerprint & UINT64_MASK, component_id)
            for doc_id, fingerprint, component_id in groups
        ],
        reference_duplicate_groups(rows),
    )
    assert len({row.fingerprint for row in groups if row.component_id == 0}) > 1


def test_sample_corpus_matches_reference(spark, shop_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(shop_dir, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_duplicate_groups(rows)
    ]
    assert_rows_equal(queries.near_duplicates(spark, shop_dir), expected)


def test_keeps_one_row_per_duplicate_group(spark):
    unique_rows = [(1, "a b c"), (2, "d e f"), (2, "g h i"), (4, None), (None, "j k l")]
    docs = documents(
        spark, [*unique_rows, *unique_rows, (3, "A  B C"), (None, "a b c"), (5, " ")]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), unique_rows)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
