from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from paystrata.llm import plans
from paystrata.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    build_blocking_masks,
    find_near_duplicates,
    find_spanning_edges,
    build_tile_pairs,
)
from tests.llm.corpus import create_corpus, ascii_lower, generate_prose, words
from tests.support import create_df, collect_sorted_rows


def reference_simhash(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(fingerprints):
    """Map each node to the smallest node in its connected component by comparing all pairs of fingerprints."""
    components = {node: {node} for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            hamming_distance(fingerprints[left], fingerprints[right]) <= 4
            and right not in components[left]
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def walks():
    """Generate fingerprints by random walks with steps just inside or outside the Hamming radius, plus a dense cluster."""
    rng, fingerprints = random.Random(1), {0, 15, 2**64 - 1, 2**60 - 1}
    for _ in range(25):
        current = rng.getrandbits(64)
        for _ in range(20):
            current ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 4, 4, 4, 4, 5]))
            )
            fingerprints.add(current)
    fingerprints |= {
        current ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(250)
    }
    return [(fingerprint + 2**63) % 2**64 - 2**63 for fingerprint in fingerprints]


def test_plan_matches_brute_force_reference(spark, sample_dir, sample_docs):
    fingerprints = {
        doc_id: reference_simhash(doc["text"]) for doc_id, doc in sample_docs.items()
    }
    components = reference_connected_components(fingerprints)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )
    assert (
        collect_sorted_rows(
            plans.simhash_dedup(spark, sample_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    "sizes",
    [{"tile_size": 16}, {"tile_size": 16, "group_size": 20}],
    ids=["tiles", "groups"],
)
def test_partitioning_preserves_connected_components(spark, walks, sizes):
    fingerprints = create_df(spark, zip(walks), "fingerprint bigint")
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(
            dict(zip(walks, walks))
        ).items()
        if node != root
    )
    assert (
        collect_sorted_rows(find_fingerprint_components(fingerprints, **sizes))
        == expected
    )


def test_tile_pairs_are_unique_and_pruned_by_popcount(spark, nothing_is_small, walks):
    actual_pairs = []
    for left, right in build_tile_pairs(
        create_df(spark, zip(walks), "fingerprint bigint"), 4, 16, 10_000
    ).collect():
        assert len(left) <= 32
        actual_pairs += (
            combinations(left, 2)
            if right is None
            else [(a, b) for a in left for b in right]
        )
    expected_pairs = [
        (a, b)
        for a, b in combinations(sorted(walks), 2)
        if abs(hamming_distance(a, 0) - hamming_distance(b, 0)) <= 4
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual_pairs) == expected_pairs


@pytest.mark.parametrize("count", [0, 10**5, 10**6, 10**8, 10**9, 10**11, 10**12])
def test_blocking_masks_tolerate_four_bit_flips_and_bound_group_size(count):
    masks = build_blocking_masks(count, 4, 65536)
    rng = random.Random(count)
    assert len(masks) <= 35 and all(
        count >> mask.bit_count() < 8 * 65536 and mask < 2**64 for mask in masks
    )
    used_bits = [
        bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)
    ] or range(64)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(used_bits, 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("count", [10**6, 4 * 10**6, 5 * 10**7])
def test_unused_bits_reduce_group_size_without_extra_masks(count):
    masks = build_blocking_masks(count, 4, 65536)
    assert len(masks) == 5 and all(
        8192 <= count >> mask.bit_count() < 16384 for mask in masks
    )


def test_fully_connected_tile_yields_spanning_tree():
    clique = np.array([1 << i | 1 << j for i, j in combinations(range(62), 2)])
    nodes, roots = find_spanning_edges(clique, None, 4)
    assert len(nodes) == len(clique) - 1 and len(set(roots)) == 1


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_prose(1, 3000)
    rows = [
        (None, long_text),
        (5, f"{long_text} P.S."),
        (7, long_text.upper()),
        (8, generate_prose(2)),
        (8, generate_prose(2)),
        (9, None),
        (10, " "),
    ]
    docs = create_corpus(spark, rows)
    groups = collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "component_id", "group_size"
    )
    assert groups == [
        (None, 5, 3),
        (5, 5, 3),
        (7, 5, 3),
        (8, 8, 2),
        (9, 9, 2),
        (10, 9, 2),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id") == [
        (5,),
        (8,),
        (9,),
    ]
