"""Frequent pair and itemset mining with exact counts."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    try_divide,
)

from starhouse.model import WALK_IN_CUSTOMER
from starhouse.operators.frames import union_all
from starhouse.operators.graph import page_rank
from starhouse.operators.ordering import add_row_number
from starhouse.operators.pairs import (
    BLOCK_SIZE,
    find_large_groups,
    generate_group_pairs,
)
from starhouse.operators.skew import Probe, lookup
from starhouse.sources.scratch import materialize

BASKET_KEY = ("customer_id", "store_id", "sale_date")

_BITMASK_WIDTH = 63


@dataclass(frozen=True)
class Baskets:
    """Basket items, with one row per distinct product for each customer, store and day.

    ``large`` lists the baskets too large for pair generation in a single block, or is None if there are none.
    """

    items: DataFrame
    count: int
    large: DataFrame | None

    @classmethod
    def from_sales(
        cls, sales: DataFrame, anonymous_customer_id: str = WALK_IN_CUSTOMER
    ) -> "Baskets":
        """Build baskets from sales, excluding undated sales and the shared anonymous customer account."""
        eligible_sales = sales.filter(
            isnotnull("sale_date") & (col("customer_id") != anonymous_customer_id)
        )
        items = materialize(eligible_sales.select(*BASKET_KEY, "product_id").distinct())
        basket_sizes = items.groupBy(*BASKET_KEY).count()
        basket_count, large_count = basket_sizes.agg(
            F.count("*"), count_if(col("count") > BLOCK_SIZE)
        ).first()
        return cls(
            items,
            basket_count,
            find_large_groups(items, BASKET_KEY) if large_count else None,
        )


def find_frequent_pairs(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift.

    Two optimizations reduce pair generation while keeping counts exact. First, products in fewer than
    ``min_baskets`` baskets are pruned. Second, co-occurrences in the largest baskets are counted with
    per-product bitmasks. A frequent pair only needs to be generated from the smallest basket containing it,
    so a bitmask-encoded basket only pairs products that also appear in at least ``min_baskets - 1`` larger ones.
    """
    items = _with_basket_bit(baskets)
    frequent_products = materialize(
        items.groupBy("product_id")
        .agg(F.count("*").alias("baskets"), bit_or("bit").alias("mask"))
        .filter(col("baskets") >= min_baskets)
    )
    is_unmasked = col("bit") == 0
    larger_basket_count = bit_count(col("mask").bitwiseAND(col("bit") - 1))
    eligible_items = lookup(items, frequent_products, "product_id", "inner").filter(
        is_unmasked | (larger_basket_count >= min_baskets - 1)
    )
    pair_counts = (
        generate_group_pairs(
            eligible_items, BASKET_KEY, "product_id", baskets.large, carried=["bit"]
        )
        .groupBy("a", "b")
        .agg(count_if(is_unmasked).alias("count"))
    )
    pairs = candidates = materialize(
        pair_counts.filter(col("count") >= min_baskets)
        if baskets.large is None
        else pair_counts
    )
    for side in ("a", "b"):
        product_stats = frequent_products.toDF(side, f"baskets_{side}", f"mask_{side}")
        pairs = lookup(pairs, product_stats, side, probe=Probe(candidates))

    support_count = col("count") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    confidence = support_count / col("baskets_a")
    lift = (
        support_count.cast("double")
        * baskets.count
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pairs.filter(support_count >= min_baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        support_count.alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 3, min_support_denominator: int = 5000
) -> DataFrame:
    """Return itemsets of two or more products that meet both the absolute and relative support thresholds.

    Itemsets are extended Apriori-style from :func:`find_frequent_pairs`, one product at a time. Each is stored as
    a sorted ``prefix`` plus a last product. Two frequent itemsets with the same basket and prefix form a longer
    candidate if their last products are a frequent pair. Infrequent candidates are pruned at each level, which
    avoids enumerating every subset of a basket.
    """
    min_support_count = max(
        min_baskets, math.ceil(baskets.count / min_support_denominator)
    )
    itemset_key = ["prefix", "product_id"]
    pairs = find_frequent_pairs(baskets, min_support_count).select(
        "product_a", "product_b", "pair_baskets"
    )
    pairs = materialize(pairs.toDF("a", "b", "count"))
    paired_products = materialize(
        pairs.select(explode(array("a", "b")).alias("product_id")).distinct()
    )
    singletons = lookup(
        baskets.items, paired_products, "product_id", "semi"
    ).withColumn("prefix", array().cast("array<string>"))

    candidates = _generate_candidates(singletons, pairs, baskets)
    itemsets_by_level = [
        pairs.select(array("a").alias("prefix"), col("b").alias("product_id"), "count")
    ]
    while (
        not itemsets_by_level[-1]
        .groupBy("prefix")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        candidates = _generate_candidates(
            lookup(
                candidates,
                itemsets_by_level[-1].select(*itemset_key),
                itemset_key,
                "semi",
            ),
            pairs,
            baskets,
        )
        itemsets_by_level.append(
            materialize(
                candidates.groupBy(*itemset_key)
                .count()
                .filter(col("count") >= min_support_count)
            )
        )

    return union_all(itemsets_by_level).select(
        concat_ws("|", "prefix", "product_id").alias("product_ids"),
        (size("prefix") + 1).cast("bigint").alias("set_size"),
        col("count").alias("baskets"),
        try_divide("count", lit(baskets.count)).alias("support"),
    )


def compute_centrality(pairs: DataFrame) -> DataFrame:
    """Rank products by PageRank on the graph from :func:`find_frequent_pairs`, weighted by basket count."""
    edges = pairs.select("product_a", "product_b", "pair_baskets").toDF(
        "a", "b", "weight"
    )
    return page_rank(edges).withColumnRenamed("node", "product_id")


def _generate_candidates(
    itemsets: DataFrame, pairs: DataFrame, baskets: Baskets
) -> DataFrame:
    """Generate candidates one item longer. Large prefix groups join to ``pairs`` to avoid enumerating all pairs."""
    group_key, itemsets = [*BASKET_KEY, "prefix"], materialize(itemsets)
    if baskets.large is None:
        candidates = generate_group_pairs(itemsets, group_key, "product_id", None)
    else:
        large_groups = find_large_groups(itemsets, group_key)
        small_group_rows, large_group_rows = (
            materialize(lookup(itemsets, large_groups, group_key, how))
            for how in ("anti", "semi")
        )
        extensions = lookup(
            large_group_rows.withColumnRenamed("product_id", "a"),
            pairs.select("a", "b"),
            "a",
            "inner",
        )
        valid_extensions = extensions.join(
            large_group_rows.withColumnRenamed("product_id", "b"),
            [*group_key, "b"],
            "semi",
        )
        candidates = generate_group_pairs(
            small_group_rows, group_key, "product_id", None
        ).unionByName(valid_extensions)
    return candidates.select(
        *BASKET_KEY,
        array_append("prefix", col("a")).alias("prefix"),
        col("b").alias("product_id"),
    )


def _with_basket_bit(baskets: Baskets) -> DataFrame:
    """Add a ``bit`` column: a distinct bit for each of the largest baskets (lowest for the largest), otherwise 0."""
    if baskets.large is None:
        return baskets.items.withColumn("bit", lit(0).cast("bigint"))
    ranked = add_row_number(
        baskets.large, [desc("size"), *BASKET_KEY], "place", after=-1
    )
    basket_bits = ranked.filter(col("place") < _BITMASK_WIDTH).select(
        *BASKET_KEY, expr("shiftleft(1L, int(place))").alias("bit")
    )
    return lookup(baskets.items, basket_bits, BASKET_KEY).fillna({"bit": 0})
