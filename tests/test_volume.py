"""Tests for shuffle volume when jobs treat their tables as large. All test data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from starhouse.baskets.affinity import Baskets
from starhouse.history.replay import replay_moves
from starhouse.incremental.facts import (
    compute_fact_changes,
    get_latest_updates,
    merge_updates,
    reassign_customer_keys,
)
from starhouse.incremental.totals import daily_store_totals, merge_and_refresh
from starhouse.model import DIM_CUSTOMER, FACT_TYPES, SALES
from starhouse.models.recommendations import recommend
from starhouse.operators.dedup import find_duplicate_keys
from starhouse.operators.merge import (
    SIGN,
    apply_changes_by_partition,
    get_matching_rows,
    compute_upsert_changes,
)
from starhouse.operators.sieve import Sieve
from starhouse.operators.sizing import estimated_bytes
from starhouse.operators.skew import lookup
from starhouse.plans.gold import build_fact
from starhouse.plans.silver import clean_input
from starhouse.plans.star import Star
from starhouse.plans.trial import build_temp_gold_warehouse
from starhouse.reports.kpis import cube
from starhouse.sources.inputs import Inputs
from starhouse.sources.scratch import materialize
from starhouse.streaming.batches import run_available_now
from starhouse.streaming.sales import maintain_fact
from tests.awkward_inputs import write_inputs
from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    count_shuffled_rows_with_column,
    settings,
    collect_shuffle_stats,
    shuffles_of_writes,
    get_reference_rows,
    stopped_before_publishing,
)

SALE_COUNT = 3000
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Inputs:
    """Build inputs with sales spread round-robin over three months. About 1% are duplicated and 1% are updated."""

    def make_sale(n: int, quantity: str) -> tuple:
        return (
            n,
            f"2026-0{n % 3 + 1}-15",
            f"CU{n % 200}",
            f"PR{n % 47}",
            f"ST{n % 5}",
            quantity,
            "2.50",
        )

    raw_sales = [make_sale(n, "2") for n in range(SALE_COUNT)] + [
        make_sale(n, str(n % 3 + 1)) for n in range(0, SALE_COUNT, 100)
    ]
    tables = {
        "raw_customers": [
            (n, f"CU{n}", f"Buyer {n}", None, "Alder", "North", "2025-01-01")
            for n in range(200)
        ],
        "raw_products": [
            (n, f"PR{n}", f"Lamp {n}", f"Kind {n % 4}", "3") for n in range(47)
        ],
        "raw_stores": [
            (n, f"ST{n}", f"Shop {n}", "Alder", f"State {n % 2}") for n in range(5)
        ],
        "raw_sales": [(*row, datetime(2026, 4, 1)) for row in raw_sales],
        "sales_updates": [
            (n, *make_sale(n, "7"), n % 4 == 0) for n in range(1, SALE_COUNT + 300, 101)
        ],
        "customer_moves": [
            (n, f"CU{n}", "Birch", "South", date(2026, 1, 1)) for n in range(4)
        ],
    }
    return Inputs(spark, write_inputs(tmp_path_factory.mktemp("shop"), tables))


def test_sieve_has_no_false_negatives_and_few_false_positives(spark):
    keys = [None, *range(-3000, 3000, 20)]
    key_filter = Sieve.of(create_df(spark, "id int", [(key,) for key in keys]))
    df = create_df(
        spark, "id bigint", [(key,) for key in (None, None, 2**40, *range(-3000, 3000))]
    )
    matched_ids = {row.id for row in key_filter.passing(df).collect()}
    assert set(keys) <= matched_ids and len(matched_ids) < 1.2 * len(keys)
    assert_same_rows(key_filter.passing(df).union(key_filter.failing(df)), df)


def test_cleaning_edge_case_sales_matches_reference_with_large_data_conf(
    spark, awkward
):
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            clean_input(awkward, SALES), get_reference_rows(awkward, "silver_sales")
        )


def test_load_shuffles_full_sales_rows_only_for_dimension_joins(spark, shop):
    with settings(spark, LARGE_DATA_CONF), shuffles_of_writes() as shuffles:
        warehouse = build_temp_gold_warehouse(shop)
    assert_same_rows(warehouse.fact.read(), get_reference_rows(shop, "fact_sales"))
    assert count_shuffled_rows_with_column("unit_price", shuffles) < 3.2 * SALE_COUNT


def test_recommend_does_not_shuffle_every_candidate(spark):
    # Three customers each bought all 30 products in one basket; every other customer bought just one.
    purchases = [
        (f"R{n}", f"P{product:02d}") for n in range(3) for product in range(30)
    ]
    purchases += [(f"C{n}", f"P{n % 30:02d}") for n in range(300)]
    sales = create_df(spark, "customer_id string, product_id string", purchases)
    baskets = Baskets.from_sales(
        sales.withColumns({"store_id": lit("S"), "sale_date": lit(date(2026, 1, 1))})
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffles_of_writes() as shuffles:
        actual = (
            recommend(baskets).select("customer_id", "rec_rank", "product_id").collect()
        )
    top_products = {
        n: [product for product in range(30) if product != n % 30][:10]
        for n in range(300)
    }
    assert_same_rows(
        actual,
        [
            (f"C{n}", rank, f"P{p:02d}")
            for n in top_products
            for rank, p in enumerate(top_products[n], 1)
        ],
    )
    assert max(shuffle.rows for shuffle in shuffles) < 4 * len(purchases)


def test_recommend_finds_unpurchased_products_when_customer_bought_most_of_catalog(
    spark,
):
    purchases = [("busy", f"P{n:04d}", f"S{n}") for n in range(5, 5000)]
    purchases += [("modest", f"Q{n:02d}", f"S{n}") for n in range(12)]
    sales = create_df(
        spark, "customer_id string, product_id string, store_id string", purchases
    )
    baskets = Baskets.from_sales(sales.withColumn("sale_date", lit(date(2026, 1, 1))))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = (
            recommend(baskets).select("customer_id", "rec_rank", "product_id").collect()
        )
    expected = [
        row
        for n in range(10)
        for row in (("busy", n + 1, f"Q{n:02d}"), ("modest", n + 1, f"P{n + 5:04d}"))
    ]
    assert_same_rows(actual, expected)


def test_customer_attributes_are_not_shuffled_in_other_dimension_joins(spark, shop):
    star = Star.stored(build_temp_gold_warehouse(shop))
    with settings(spark, LARGE_DATA_CONF):
        shuffles = collect_shuffle_stats(
            star.sales("customer_name", "customer_id", "product_name")
        )
    assert count_shuffled_rows_with_column("customer_name", shuffles) == 200


def test_streaming_updates_shuffle_unchanged_sales_only_on_write(spark, shop):
    warehouse = build_temp_gold_warehouse(shop)
    with settings(spark, LARGE_DATA_CONF), shuffles_of_writes() as shuffles:
        run_available_now(maintain_fact(warehouse, shop.stream("sales_updates")))
    assert_same_rows(
        warehouse.fact.read(), get_reference_rows(shop, "fact_merge_updates")
    )
    assert count_shuffled_rows_with_column("unit_price", shuffles) < 1.3 * SALE_COUNT


def test_cube_customer_shuffle_scales_beyond_session_shuffle_partitions(spark, shop):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        cube_df = cube(Star.from_inputs(shop))
        assert_same_rows(cube_df, get_reference_rows(shop, "sales_cube"))
        assert (
            next(
                shuffle.tasks
                for shuffle in collect_shuffle_stats(cube_df)
                if "customer_id" in shuffle.columns
            )
            > 8
        )


def test_totals_refresh_shuffles_unchanged_sales_only_on_write(spark, shop):
    warehouse = build_temp_gold_warehouse(shop)
    with settings(spark, LARGE_DATA_CONF), shuffles_of_writes() as shuffles:
        merge_and_refresh(warehouse, shop.read("sales_updates"))
    assert_same_rows(
        daily_store_totals(warehouse).read(),
        get_reference_rows(shop, "daily_totals_refresh"),
    )
    assert count_shuffled_rows_with_column("unit_price", shuffles) < 1.3 * SALE_COUNT


def test_merge_shuffles_unchanged_sales_only_on_write(spark, shop):
    warehouse = build_temp_gold_warehouse(shop)
    with settings(spark, LARGE_DATA_CONF), shuffles_of_writes() as shuffles:
        merge_updates(warehouse, shop.read("sales_updates"))
    assert_same_rows(
        warehouse.fact.read(), get_reference_rows(shop, "fact_merge_updates")
    )
    assert count_shuffled_rows_with_column("unit_price", shuffles) < 1.3 * SALE_COUNT


def test_single_month_merge_does_not_shuffle_other_partitions(spark, shop):
    warehouse = build_temp_gold_warehouse(shop)
    updates = shop.read("sales_updates").filter("sale_date = '2026-02-15'")
    with settings(spark, LARGE_DATA_CONF), shuffles_of_writes() as shuffles:
        assert merge_updates(warehouse, updates) == ["2026-02"]
    assert count_shuffled_rows_with_column("unit_price", shuffles) < 0.5 * SALE_COUNT


def test_reassign_customer_keys_does_not_join_sales_of_unchanged_customers(spark, shop):
    warehouse = build_temp_gold_warehouse(shop)
    customers = warehouse.dimension(DIM_CUSTOMER)
    customers.replace(replay_moves(customers.read(), shop.read("customer_moves")))
    with settings(spark, LARGE_DATA_CONF), shuffles_of_writes() as shuffles:
        reassign_customer_keys(warehouse)
    assert_same_rows(
        warehouse.fact.read(), get_reference_rows(shop, "fact_rebind_versions")
    )
    assert count_shuffled_rows_with_column("unit_price", shuffles) < 1.3 * SALE_COUNT


def test_totals_refresh_rewrites_files_without_shuffling_unchanged_sales(spark, shop):
    warehouse = build_temp_gold_warehouse(shop)
    with settings(spark, LARGE_DATA_CONF), shuffles_of_writes() as shuffles:
        merge_and_refresh(warehouse, shop.read("sales_updates"))
    assert_same_rows(
        warehouse.fact.read(), get_reference_rows(shop, "fact_merge_updates")
    )
    assert_same_rows(
        daily_store_totals(warehouse).read(),
        get_reference_rows(shop, "daily_totals_refresh"),
    )
    assert count_shuffled_rows_with_column("unit_price", shuffles) < 0.1 * SALE_COUNT


def test_lookup_splits_skewed_keys_at_high_parallelism(spark):
    fact = spark.range(0, 100_000, numPartitions=16).selectExpr(
        "id", "IF(id % 20 = 0, 0, id) AS member"
    )
    dimension = spark.range(100_000).selectExpr("id AS member", "-id AS label")
    with settings(spark, LARGE_DATA_CONF):
        joined = lookup(fact, dimension, "member", tasks=64).filter("label <=> -member")
        assert joined.count() == 100_000
        assert largest_partition_share(joined) < 0.04


def test_compute_fact_changes_shuffles_old_and_new_rows_once(spark, shop):
    warehouse = build_temp_gold_warehouse(shop)
    updates = get_latest_updates(shop.read("sales_updates"))
    expected = compute_fact_changes(warehouse, updates)
    with settings(spark, LARGE_DATA_CONF), shuffles_of_writes() as shuffles:
        changes = compute_fact_changes(warehouse, updates)
    assert_same_rows(changes, expected)
    assert (
        count_shuffled_rows_with_column("sales_amount", shuffles)
        < 1.2 * expected.count()
    )


def test_large_upsert_skips_identical_and_unmatched_target_rows(spark):
    target = spark.range(20_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, 'old') AS value"
    )
    update_keys = range(0, 21_000, 10)
    updates = create_df(
        spark,
        "id bigint, value string, gone boolean",
        [(n, None, n % 70 == 0) for n in update_keys],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes = compute_upsert_changes(
            target, updates.filter("NOT gone").drop("gone"), updates, "id", col("gone")
        )
    old = {(n, "old" if n % 3 else None) for n in update_keys if n < 20_000}
    new = {(n, None) for n in update_keys if n % 70}
    assert_same_rows(
        changes, [(*row, -1) for row in old - new] + [(*row, 1) for row in new - old]
    )


@pytest.mark.parametrize("missing", [0, 30_000])
def test_find_duplicate_keys_scales_tasks_with_input_size(spark, missing):
    ids = materialize(
        spark.range(60_003 + missing).selectExpr(
            "IF(id < 60003, string(id % 60000), NULL) AS id"
        )
    )
    with settings(
        spark,
        LARGE_DATA_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"},
    ):
        with shuffles_of_writes() as shuffles:
            duplicates = find_duplicate_keys(ids, "id")
    assert_same_rows(
        duplicates, [("0", 2), ("1", 2), ("2", 2)] + [(None, missing)] * bool(missing)
    )
    assert max(shuffles, key=lambda shuffle: shuffle.rows).tasks > 8
    assert count_shuffled_rows_with_column("id", shuffles) < 61_000


@pytest.mark.parametrize("broadcast_limit", ["-1", "4k"])
def test_partition_rewrite_does_not_shuffle_unchanged_sales(
    spark, shop, broadcast_limit
):
    warehouse = build_temp_gold_warehouse(shop)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ), shuffles_of_writes() as shuffles:
        months = merge_updates(warehouse, shop.read("sales_updates"))
    assert_same_rows(
        warehouse.fact.read(), get_reference_rows(shop, "fact_merge_updates")
    )
    assert [path.rpartition("=")[2] for path in warehouse.fact.folders()] == months
    assert count_shuffled_rows_with_column("unit_price", shuffles) < 0.1 * SALE_COUNT


def test_replaying_edge_case_updates_is_idempotent_and_does_not_shuffle_fact(
    spark, awkward
):
    warehouse = build_temp_gold_warehouse(awkward)
    updates = awkward.read("sales_updates")
    with settings(spark, LARGE_DATA_CONF):
        merge_and_refresh(warehouse, updates)
        version = warehouse.fact.version()
        with shuffles_of_writes() as shuffles:
            merge_and_refresh(warehouse, updates.filter("sale_id % 20 = 0"))
    assert warehouse.fact.version() == version
    assert_same_rows(
        daily_store_totals(warehouse).read(),
        get_reference_rows(awkward, "daily_totals_refresh"),
    )
    assert (
        count_shuffled_rows_with_column("unit_price", shuffles)
        < 0.1 * warehouse.fact.read().count()
    )


def test_interrupted_large_merge_preserves_fact_and_retry_shuffles_few_rows(
    spark, shop
):
    warehouse = build_temp_gold_warehouse(shop)
    updates = shop.read("sales_updates")
    with settings(spark, LARGE_DATA_CONF):
        with stopped_before_publishing("fact_sales"):
            merge_updates(warehouse, updates)
        assert_same_rows(warehouse.fact.read(), get_reference_rows(shop, "fact_sales"))
        with shuffles_of_writes() as shuffles:
            merge_updates(warehouse, updates)
    assert_same_rows(
        warehouse.fact.read(), get_reference_rows(shop, "fact_merge_updates")
    )
    assert count_shuffled_rows_with_column("unit_price", shuffles) < 0.1 * SALE_COUNT


def test_emptying_large_partition_does_not_rewrite_or_shuffle_other_partitions(
    spark, shop
):
    warehouse = build_temp_gold_warehouse(shop)
    other_partitions = [
        path for path in warehouse.fact.folders() if not path.endswith("2026-02")
    ]
    february_sales = (
        shop.read(SALES.source)
        .filter("sale_date = '2026-02-15'")
        .dropDuplicates(["sale_id"])
    )
    updates = february_sales.selectExpr(
        "sale_id AS update_id", *SALES.columns, "true AS is_void"
    )
    with settings(spark, LARGE_DATA_CONF), shuffles_of_writes() as shuffles:
        assert merge_updates(warehouse, updates) == ["2026-02"]
    assert [
        path for path in warehouse.fact.folders() if "sale_month=" in path
    ] == other_partitions
    assert_same_rows(
        warehouse.fact.read(),
        [row for row in get_reference_rows(shop, "fact_sales") if row[1].month != 2],
    )
    assert count_shuffled_rows_with_column("unit_price", shuffles) < 0.8 * SALE_COUNT


def test_sales_with_hot_product_keys_are_shuffled_only_for_customer_join(spark):
    def make_dimension(role: str, count: int):
        columns = (
            f"string(id) AS {role}_id",
            f"id + 1 AS {role}_sk",
            "true AS is_current",
        )
        return materialize(spark.range(0, count, numPartitions=1).selectExpr(*columns))

    dimensions = {
        role: make_dimension(role, count)
        for role, count in (("customer", 9000), ("product", 4000), ("store", 5))
    }
    # Ten products account for 75% of sales. Some of the remaining sales have an unknown or null product ID.
    product_expr = (
        "CASE WHEN id % 4 > 0 THEN id % 10 WHEN id % 100 > 0 THEN id % 4999 END"
    )
    base_df = spark.range(20_000).selectExpr(
        "id", "DATE '2026-01-15' AS sale_date", f"{product_expr} AS product"
    )
    id_exprs = (
        "string(id % 9000) AS customer_id",
        "string(product) AS product_id",
        "string(id % 5) AS store_id",
    )
    sales = materialize(
        base_df.selectExpr(
            "id AS sale_id",
            "sale_date",
            *id_exprs,
            "2L AS quantity",
            "2.5D AS unit_price",
        )
    )
    broadcast_limit = str(estimated_bytes(dimensions["product"]) // 4)
    with settings(
        spark,
        LARGE_DATA_CONF | {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit},
    ):
        fact = build_fact(sales, lambda dimension: dimensions[dimension.role])
        surrogate_key_exprs = (
            "id % 9000 + 1",
            "IF(product < 4000, product + 1, NULL)",
            "id % 5 + 1",
        )
        assert_same_rows(
            fact,
            base_df.selectExpr(
                "id", "sale_date", *surrogate_key_exprs, "2", "2.5D", "5D"
            ),
        )
        assert (
            count_shuffled_rows_with_column("unit_price", collect_shuffle_stats(fact))
            < 1.3 * 20_000
        )


def test_insert_heavy_upsert_does_not_shuffle_unmatched_target_rows(spark):
    target = spark.range(20_000).selectExpr("id", "'old' AS value")
    update_keys = spark.range(60_000).filter("id % 100 = 0 OR id >= 19999")
    updates = update_keys.selectExpr("id", "'new' AS value")
    replaced_rows = target.join(update_keys, "id").collect()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffles_of_writes() as shuffles:
            changes = compute_upsert_changes(target, updates, updates, "id", lit(False))
        matching = get_matching_rows(target, updates, "id")
        assert_same_rows(matching, replaced_rows)
        assert count_shuffled_rows_with_column(
            "value", collect_shuffle_stats(matching)
        ) < 2 * len(replaced_rows)
        assert get_matching_rows(target.limit(0), updates, "id").isEmpty()
    assert_same_rows(
        changes,
        [(*row, -1) for row in replaced_rows]
        + [(*row, 1) for row in updates.collect()],
    )
    assert count_shuffled_rows_with_column(
        "value", shuffles
    ) < updates.count() + 2 * len(replaced_rows)


def parquet_bytes(directory: Path | str) -> int:
    return sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))


def test_initial_and_rewritten_partitions_are_smaller_than_snappy_baseline(
    spark, warehouse, tmp_path
):
    key_exprs = [
        f"pmod(xxhash64(id, {count}), {count})" for count in (900_000, 300_000, 160)
    ]
    date_expr = "add_months(DATE '2026-01-15', int(id % 2))"
    sales = (
        spark.range(0, 60_000, numPartitions=1)
        .selectExpr("id", date_expr, *key_exprs, "2L", "2.5D", "5D")
        .toDF(*FACT_TYPES)
    )
    sales.write.parquet(f"{tmp_path}/plain", compression="snappy")
    warehouse.fact.replace(sales)
    deletes = sales.filter("sale_id = 1").withColumn(SIGN, lit(-1))
    assert apply_changes_by_partition(warehouse.fact, deletes, "sale_id") == ["2026-02"]
    assert_same_rows(warehouse.fact.read(), sales.filter("sale_id != 1"))
    for partition_dir in warehouse.fact.folders():
        assert (
            0
            < parquet_bytes(partition_dir)
            < 0.8 * parquet_bytes(tmp_path / "plain") / 2
        )
