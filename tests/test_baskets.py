"""Test frequent pairs and itemsets against brute force, using synthetic sales with a few very large baskets."""

import itertools
import random
from collections import Counter
from datetime import date

import pytest

from starhouse.baskets.affinity import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from starhouse.operators.pairs import BLOCK_SIZE
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def contents() -> list[set[str]]:
    rng = random.Random(7)
    common = [f"P{i}" for i in range(30)]
    small_baskets = [set(rng.sample(common, rng.randint(1, 6))) for _ in range(200)]
    large_baskets = [
        {*rng.sample(common, 12), *(f"Q{group}-{i}" for i in range(2 * BLOCK_SIZE))}
        for group in (0, 0, 1, 1)
    ]
    return [
        *small_baskets,
        *large_baskets,
        *({f"Q{group}-{i}"} for group in (0, 1) for i in range(2 * BLOCK_SIZE)),
    ]


@pytest.fixture(scope="module")
def baskets(spark, contents) -> Baskets:
    return make_baskets(spark, contents)


def make_baskets(spark, contents: list[set[str]]) -> Baskets:
    rows = [
        (f"C{i}", "S", date(2026, 1, 1), item)
        for i, items in enumerate(contents)
        for item in items
    ]
    rows += rows[:50] + [("CU1", "S", date(2026, 1, 1), "P1"), ("C0", "S", None, "P2")]
    sales = create_df(
        spark,
        "customer_id string, store_id string, sale_date date, product_id string",
        rows,
    )
    return Baskets.from_sales(sales)


def pair_counts(contents: list[set[str]], min_baskets: int) -> list[tuple]:
    counts = Counter(
        pair for items in contents for pair in itertools.combinations(sorted(items), 2)
    )
    return [(*pair, count) for pair, count in counts.items() if count >= min_baskets]


@pytest.mark.parametrize("min_baskets", [3, 6])
def test_pair_counts_include_large_baskets_skipped_in_pair_generation(
    baskets, contents, min_baskets
):
    assert baskets.count == len(contents) and baskets.large.count() == 4
    pairs = find_frequent_pairs(baskets, min_baskets)
    assert_same_rows(
        pairs.select("product_a", "product_b", "pair_baskets"),
        pair_counts(contents, min_baskets),
    )


def test_finds_pairs_exclusive_to_large_baskets_beyond_bitmask_capacity(spark):
    rng = random.Random(8)
    contents = [
        {f"P{item}" for item in rng.sample(range(3000), BLOCK_SIZE + 1 + extra)}
        for extra in range(70)
    ]
    pairs = find_frequent_pairs(make_baskets(spark, contents))
    assert_same_rows(
        pairs.select("product_a", "product_b", "pair_baskets"), pair_counts(contents, 3)
    )


def test_finds_frequent_itemsets_of_all_sizes(baskets, contents):
    def extend_itemset(prefix: list[str], matching_baskets: list[set[str]]):
        item_counts = Counter(
            item
            for items in matching_baskets
            for item in items
            if not prefix or item > prefix[-1]
        )
        for item, count in item_counts.items():
            if count >= 3:
                yield "|".join([*prefix, item]), len(prefix) + 1, count, count / len(
                    contents
                )
                yield from extend_itemset(
                    [*prefix, item],
                    [items for items in matching_baskets if item in items],
                )

    expected = [itemset for itemset in extend_itemset([], contents) if itemset[1] > 1]
    assert max(size for _, size, _, _ in expected) >= 4
    assert_same_rows(find_frequent_itemsets(baskets), expected)
