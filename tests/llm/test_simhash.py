import random
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from starhouse.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
    compress_edges,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support import assert_same_rows, create_df, collect_rows


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_groups(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset[int]]:
    return find_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= radius
        ],
    )


@pytest.mark.parametrize(
    "radius, variants_per_task",
    [(4, 2**22), (4, 20_000), (3, 50_000), (1, 100), (0, 1)],
)
def test_edges_yield_same_components_as_brute_force(spark, radius, variants_per_task):
    rng = random.Random(radius)

    def flip_bits(bits: int, num_flips: int, positions: range = range(64)) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(positions, num_flips))

    pairs = [rng.getrandbits(64) for _ in range(300)]
    pairs += [flip_bits(bits, rng.randint(1, 6)) for bits in pairs]
    chain = [0]
    for _ in range(50):
        chain.append(flip_bits(chain[-1], rng.randint(3, 5)))
    dense_cluster = [
        flip_bits(2**64 - 1, rng.randint(0, 5), range(3, 64, 4)) for _ in range(400)
    ]
    fingerprints = set(map(signed, pairs + chain + dense_cluster))

    edges = collect_rows(
        find_near_duplicate_edges(
            create_df(spark, "fingerprint bigint", zip(fingerprints)),
            radius,
            variants_per_task,
        )
    )

    assert len(set(map(frozenset, edges))) == len(edges) and all(
        0 < hamming_distance(*edge) <= radius for edge in edges
    )
    assert find_connected_components(fingerprints, edges) == brute_force_groups(
        fingerprints, radius
    )


@pytest.mark.parametrize("links_per_task", [150, 1000])
def test_compress_edges_preserves_connected_components(spark, links_per_task):
    rng = random.Random(0)
    nodes = range(-300, 300)
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(400)]
    compressed = collect_rows(
        compress_edges(create_df(spark, "a bigint, b bigint", edges), links_per_task)
    )
    assert find_connected_components(nodes, compressed) == find_connected_components(
        nodes, edges
    ) and len(compressed) <= len(edges)


def test_near_duplicate_groups_match_brute_force(spark, like_a_cluster):
    near_duplicates = [
        prose(seed % 5, 600) + f" {prose(seed, seed % 9)}" for seed in range(60)
    ]
    texts = [
        *near_duplicates,
        prose(0, 600).upper(),
        "a b",
        "A\tB",
        "a b c d e",
        "a a a a a a b",
        prose(7, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    fingerprints = {
        100 - index: reference_fingerprint(text) for index, text in enumerate(texts)
    }
    groups = brute_force_groups(set(fingerprints.values()), 4)
    expected = [
        (
            n,
            fingerprint,
            min(m for m in fingerprints if fingerprints[m] in groups[fingerprint]),
        )
        for n, fingerprint in fingerprints.items()
    ]
    assert max(map(len, groups.values())) > 3
    assert_same_rows(
        group_near_duplicates(documents(spark, zip(fingerprints, texts))), expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (prose(seed, 2000) for seed in range(4))
    expected = [(1, a), (1, b, "de", None), (None, c), (7, d), (3, None)]
    duplicates = [
        (1, a),
        (2, f"{a} more"),
        (1, b, "en", None),
        (None, c),
        (None, d),
        (4, ""),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicates + expected)),
        documents(spark, expected),
    )
    grouped_df = group_near_duplicates(
        documents(spark, [(None, c), (None, d), (7, d), (7, a)])
    ).drop("fingerprint")
    assert_same_rows(grouped_df, [(None, None), (None, 7), (7, 7), (7, 7)])
