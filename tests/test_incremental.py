"""Tests for applying change feeds to a persisted warehouse. The sales are synthetic."""

from datetime import date, datetime

import pytest

from starhouse.incremental import dimensions, facts, queries, totals
from starhouse.incremental.run import run_increment
from starhouse.model import CUSTOMERS, DIM_CUSTOMER, DIM_PRODUCT, RUN_DATE, SALES
from starhouse.plans.gold import load_fact
from starhouse.plans.silver import clean, clean_input
from starhouse.plans.trial import (
    build_temp_dimension_warehouse,
    build_temp_gold_warehouse,
)
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.inputs import INPUT_TYPES, Inputs
from tests.awkward_inputs import write_inputs
from tests.support import (
    run_reference_query,
    assert_same_rows,
    create_df,
    collect_rows,
    get_reference_rows,
    stopped_before_publishing,
)


def test_merge_rewrites_only_changed_month_partitions(spark, tmp_path):
    common = ("CU2", "PR2", "ST2", "1", "10")
    sale_dates = {
        1: "2026-01-05",
        2: "2026-02-05",
        3: "2026-03-05",
        4: None,
        5: "2026-05-05",
    }
    sales = [
        (sale_id, day, *common, datetime(2026, 6, 1))
        for sale_id, day in sale_dates.items()
    ]
    warehouse = build_temp_gold_warehouse(
        Inputs(spark, write_inputs(tmp_path, {"raw_sales": sales}))
    )
    unchanged_partitions = {
        folder
        for folder in warehouse.fact.folders()
        if folder.endswith(("2026-01", "2026-05"))
    }
    updates = [
        (10, 1, "05-01-2026", *common, None),
        (11, 2, "2026-04-05", *common, False),
        (12, 4, None, *common, True),
        (13, 3, "2026-03-06", *common, False),
        (14, 99, "2026-05-05", *common, True),
    ]
    feed = create_df(spark, INPUT_TYPES["sales_updates"], updates)

    with stopped_before_publishing("fact_sales"):
        facts.merge_updates(warehouse, feed)
    assert warehouse.fact.read().count() == 5
    assert facts.merge_updates(warehouse, feed) == [
        "2026-02",
        "2026-03",
        "2026-04",
        "undated",
    ]
    assert facts.merge_updates(warehouse, feed) == []

    partitions = warehouse.fact.folders()
    assert sorted(folder[-7:] for folder in partitions) == [
        "2026-01",
        "2026-03",
        "2026-04",
        "2026-05",
    ]
    assert len(unchanged_partitions) == 2 and unchanged_partitions <= set(partitions)
    expected = {
        1: date(2026, 1, 5),
        2: date(2026, 4, 5),
        3: date(2026, 3, 6),
        5: date(2026, 5, 5),
    }
    assert (
        dict(warehouse.fact.read().select("sale_id", "sale_date").collect()) == expected
    )


@pytest.mark.parametrize("stopped_at", ["fact_sales", "daily_store_totals"])
def test_totals_count_each_batch_exactly_once_across_retries(awkward, stopped_at):
    warehouse = build_temp_gold_warehouse(awkward)
    feed = awkward.read("sales_updates")
    totals.merge_and_refresh(warehouse, feed.filter("update_id < 400"))
    with stopped_before_publishing(stopped_at):
        totals.merge_and_refresh(warehouse, feed)
    for _ in range(2):
        totals.merge_and_refresh(warehouse, feed)
    assert_same_rows(
        totals.daily_store_totals(warehouse).read(),
        get_reference_rows(awkward, "daily_totals_refresh"),
    )


def test_product_upsert_is_idempotent(awkward):
    warehouse = build_temp_dimension_warehouse(awkward, DIM_PRODUCT)
    feed = awkward.read("product_updates")
    first_run = dimensions.upsert_products(warehouse, feed)
    second_run = dimensions.upsert_products(warehouse, feed)
    assert collect_rows(second_run.select("action").distinct()) == [("unchanged",)]
    assert_same_rows(warehouse.dimension(DIM_PRODUCT).read(), first_run.drop("action"))


def test_inferred_members_recover_from_failures_and_leave_no_orphan_sales(small):
    warehouse = build_temp_gold_warehouse(small)
    sales = clean_input(small, SALES)
    extract = clean(small.read("customer_extract"), CUSTOMERS)
    with stopped_before_publishing("dim_customer"):
        dimensions.add_inferred_members(warehouse, sales)
    for _ in range(2):
        dimensions.add_inferred_members(warehouse, sales)
    fact = load_fact(warehouse, sales)
    with stopped_before_publishing("inferred_customers"):
        dimensions.backfill_inferred_members(warehouse, extract)
    dimensions.backfill_inferred_members(warehouse, extract)

    assert fact.filter("customer_sk IS NULL").isEmpty()
    assert_same_rows(
        dimensions.inferred_customers(warehouse),
        get_reference_rows(small, "inferred_customers"),
    )
    assert set(get_reference_rows(small, "dim_customer")) < set(
        collect_rows(warehouse.dimension(DIM_CUSTOMER).read())
    )


def test_rebinding_updates_only_sales_covered_by_another_scd_version(spark, tmp_path):
    sale_dates = {1: "2025-12-31", 2: "2026-02-28", 3: "2026-03-01", 4: None}
    tables = {
        "raw_customers": [(1, "CU2", "Al", None, "Alder", "North", "2026-01-01")],
        "raw_sales": [
            (sale_id, day, "CU2", "PR2", "ST2", "1", "10", datetime(2026, 6, 1))
            for sale_id, day in sale_dates.items()
        ],
        "customer_moves": [(1, "CU2", "Birch", "South", date(2026, 3, 1))],
    }
    inputs = Inputs(spark, write_inputs(tmp_path, tables))
    result = queries.fact_rebind_versions(spark, inputs.folder).select(
        "sale_id", "customer_sk"
    )
    assert dict(result.collect()) == {1: 1, 2: 1, 3: 2, 4: 1}


def test_daily_load_recovers_from_failures_and_is_idempotent(spark, small):
    warehouse = Warehouse.open(
        spark, build_temp_gold_warehouse(small).location, "daily_"
    )
    feeds = [
        small.read(name)
        for name in ("product_updates", "customer_moves", "sales_updates")
    ]
    for table in ("dim_customer", "fact_sales"):
        with stopped_before_publishing(table):
            run_increment(warehouse, *feeds, RUN_DATE)
    for _ in range(2):
        run_increment(warehouse, *feeds, RUN_DATE)
    expected = run_reference_query(
        small, "SELECT * EXCLUDE (customer_sk) FROM warehouse_incremental_run"
    )
    assert_same_rows(
        spark.table(warehouse.sql_name("gold", "v_sales_summary")), expected
    )
    assert warehouse.fact.version() == 2
