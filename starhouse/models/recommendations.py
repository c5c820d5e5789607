"""Product recommendations based on market basket analysis.

A product's score for a customer is the greater of its popularity (share of all purchases) and its best rule score:
the confidence of an association rule from a purchased product, divided by the customer's distinct product count.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    stack,
    struct,
    try_divide,
    when,
)

from starhouse.baskets.affinity import BASKET_KEY, Baskets, find_frequent_pairs
from starhouse.model import WALK_IN_CUSTOMER
from starhouse.models.holdout import get_holdout_cutoff
from starhouse.operators.dedup import top_n_per_key
from starhouse.operators.frames import union_all
from starhouse.operators.ordering import add_group_row_number
from starhouse.operators.sizing import estimate_task_count
from starhouse.operators.skew import SALT, Probe, lookup
from starhouse.plans.star import Star
from starhouse.sources.scratch import materialize

# Smoothing term added to a rule's denominator to reduce the confidence for rarely purchased products.
_PRIOR_BASKETS = 10
_PAGE_GROWTH_FACTOR = 4


def build_training_baskets(star: Star, held_out_days: int) -> Baskets:
    """Build baskets for known customers and products, excluding the holdout period."""
    sales = star.dated_sales("product_id", "customer_id", "store_sk").filter(
        col("customer_id") != WALK_IN_CUSTOMER
    )
    store_id = coalesce(col("store_sk").cast("string"), lit(""))
    sales = materialize(
        sales.withColumn("store_id", store_id).select(*BASKET_KEY, "product_id")
    )
    return Baskets.from_sales(
        sales.filter(col("sale_date") <= get_holdout_cutoff(sales, held_out_days))
    )


def mine_association_rules(baskets: Baskets) -> DataFrame:
    """Compute the smoothed confidence of ``product_id`` -> ``companion`` for both directions of each frequent pair."""
    directed_pairs = stack(
        lit(2),
        "product_a",
        "product_b",
        "baskets_a",
        "product_b",
        "product_a",
        "baskets_b",
    )
    rules = find_frequent_pairs(baskets).select(
        directed_pairs.alias("product_id", "companion", "baskets"), "pair_baskets"
    )
    confidence = col("pair_baskets") / (col("baskets") + _PRIOR_BASKETS)
    return rules.select("product_id", "companion", confidence.alias("confidence"))


def recommend(baskets: Baskets, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-scoring products that each customer has not purchased.

    The result is exact over the whole catalogue, without a customer-product cross join. Each product has a ranked
    list of co-purchased products, and a global list ranks all products by popularity. Each of a customer's lists is
    scanned page by page until it yields ``top_n`` unpurchased products, as no later entry can reach the top N.
    """
    purchases = materialize(
        baskets.items.select("customer_id", "product_id").distinct()
    )
    popularity = purchases.groupBy("product_id").agg(
        try_divide(count("*"), lit(purchases.count())).alias("strength")
    )
    rules = mine_association_rules(baskets).select(
        array("product_id"), "companion", "confidence"
    )
    global_list_key = array().cast("array<string>").alias("list")
    pages = _paginate(
        popularity.select(global_list_key, "product_id", "strength").union(rules),
        first_page=2 * top_n,
    )

    weights = materialize(
        purchases.groupBy("customer_id").agg((1 / count("*")).alias("weight"))
    )
    product_list_key = array("product_id").alias("list")
    sampler = Probe(
        purchases.select(product_list_key).union(weights.select(global_list_key))
    )
    cursors = (
        lookup(purchases, weights, "customer_id")
        .select("customer_id", product_list_key, "weight")
        .unionByName(
            weights.select("customer_id", global_list_key, lit(1.0).alias("weight"))
        )
        .withColumn("skipped", lit(0))
    )
    candidate_dfs, active_purchases = [], purchases
    for page in itertools.count():
        customer_pages = lookup(
            cursors,
            pages.filter(col("page") == page).drop("page"),
            "list",
            "inner",
            sampler,
        )
        max_skipped = 2 * top_n * _PAGE_GROWTH_FACTOR**page - top_n
        page_results = materialize(
            _read_pages(customer_pages, active_purchases, top_n, max_skipped)
        )
        candidate_dfs.append(page_results.filter(isnull("list")))
        cursors = materialize(
            page_results.filter(isnotnull("list"))
            .groupBy("customer_id", "list", "weight")
            .agg((F.max("skipped_before") + F.sum("skipped_here")).alias("skipped"))
            .filter(col("skipped") > max_skipped)
        )
        if cursors.isEmpty():
            break
        sampler = Probe(cursors)
        active_purchases = materialize(
            lookup(
                active_purchases,
                cursors.select("customer_id").distinct(),
                "customer_id",
                "semi",
            )
        )

    candidates = union_all(candidate_dfs).select("customer_id", "product_id", "score")
    scored = (
        _repartition_by_customer(candidates, estimate_task_count(candidates, 8))
        .groupBy("customer_id", "product_id")
        .max("score")
    )
    top_products = top_n_per_key(
        scored.toDF(*candidates.columns),
        ["customer_id"],
        _ranking_order(),
        top_n,
        "rec_rank",
    )
    return top_products.select("customer_id", "rec_rank", "product_id", "score")


def _read_pages(
    customer_pages: DataFrame, purchases: DataFrame, top_n: int, max_skipped: int
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased candidates on these pages, plus cursors for unfinished lists.

    Candidate rows have a ``product_id`` and ``score``. Cursor rows have a ``list`` and counts of entries skipped as
    already purchased; another page is needed once the running total exceeds ``max_skipped``. Pages are exploded only
    after repartitioning by customer, so the many discarded candidates are neither shuffled as individual rows nor
    materialized. Skewed customers are salted by product across several tasks, and each salt emits its own rows.
    """
    hot_keys = Probe(purchases).hot_keys(["customer_id"])
    salted_key = ["customer_id", SALT]
    combined = customer_pages.unionByName(
        purchases.select("customer_id", array("product_id").alias("product_id")),
        allowMissingColumns=True,
    )
    is_owned = col("is_owned")
    num_splits = expr(hot_keys.splits_sql())
    may_need_next_page = (num_splits > 1) | (
        col("skipped_before") + col("skipped_here") > max_skipped
    )
    return (
        _repartition_by_customer(
            hot_keys.replicate(combined),
            estimate_task_count(purchases, 12 * top_n),
            SALT,
        )
        .withColumn(
            "entry",
            explode(
                arrays_zip(
                    "product_id", coalesce("strength", array()).alias("strength")
                )
            ),
        )
        .select(*salted_key, "list", "weight", "skipped", "goes_on", "entry.*")
        .filter(pmod(F.hash("product_id"), num_splits) == col(SALT))
        .withColumn(
            "is_owned",
            bool_or(isnull("list")).over(Window.partitionBy(*salted_key, "product_id")),
        )
        .filter(~is_owned | col("goes_on"))
        .withColumns(
            {
                "product_id": when(~is_owned, col("product_id")),
                "list": when(is_owned, col("list")),
            }
        )
        .groupBy(*salted_key, "product_id", "list")
        .agg(
            F.max(when(~is_owned, col("weight") * col("strength"))).alias("score"),
            F.max(when(is_owned, col("weight"))).alias("weight"),
            F.max("skipped").alias("skipped_before"),
            count_if(is_owned).alias("skipped_here"),
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*salted_key).orderBy(*_ranking_order())
            ),
        )
        .filter(
            when(isnull("list"), col("place") <= top_n).otherwise(may_need_next_page)
        )
        .drop(SALT, "place")
    )


def _repartition_by_customer(
    df: DataFrame, min_partitions: int, *extra_keys: str
) -> DataFrame:
    return df.repartition(
        max(min_partitions, df.sparkSession.sparkContext.defaultParallelism),
        "customer_id",
        *extra_keys
    )


def _ranking_order() -> list[Column]:
    return [desc_nulls_last("score"), asc("product_id")]


def _paginate(entries: DataFrame, first_page: int) -> DataFrame:
    """Split each ``list`` into pages of increasing size, ordered by descending ``strength``.

    Each row holds up to ``first_page`` entries of one page, as arrays of ``product_id`` and ``strength``.
    ``goes_on`` indicates whether the list has a next page.
    """
    with_sort_key = materialize(entries.withColumn("weakness", -col("strength")))
    ranked = add_group_row_number(
        with_sort_key, "list", ["weakness", "product_id"], "place"
    )

    def get_row_index(rank_col: str) -> Column:
        return floor((col(rank_col) - 1) / first_page)

    def get_page_index(rank_col: str) -> Column:
        num_digits = length(
            conv(get_row_index(rank_col).cast("string"), 10, _PAGE_GROWTH_FACTOR)
        )
        return when(get_row_index(rank_col) == 0, 0).otherwise(num_digits)

    with_list_size = lookup(
        ranked,
        materialize(with_sort_key.groupBy("list").count()),
        "list",
        probe=Probe(with_sort_key),
    )
    return materialize(
        with_list_size.withColumns(
            {
                "page": get_page_index("place"),
                "goes_on": get_page_index("count") > get_page_index("place"),
            }
        )
        .groupBy("list", "page", "goes_on", get_row_index("place"))
        .agg(collect_list(struct("product_id", "strength")).alias("entries"))
        .select("list", "page", "entries.product_id", "entries.strength", "goes_on")
    )
