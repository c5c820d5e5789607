"""Tests for the source-to-gold load. The hard-coded customers and addresses are synthetic."""

import logging
from datetime import date
from pathlib import Path

import pytest
from starhouse.model import CUSTOMERS, ENTITIES, SALES
from starhouse.plans import silver
from starhouse.plans.gold import load_fact
from starhouse.plans.silver import clean_input
from starhouse.plans.star import Star
from starhouse.plans.trial import build_temp_gold_warehouse
from starhouse.sources.scratch import materialize
from tests.support import assert_same_rows, create_df, physical_plan


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_cleaning_is_idempotent_and_ignores_row_order_and_duplicates(awkward, entity):
    raw = awkward.read(entity.source)
    cleaned = silver.clean(raw, entity)
    assert_same_rows(silver.clean(raw.union(raw).repartition(7), entity), cleaned)
    assert_same_rows(silver.clean(cleaned, entity), cleaned)


def test_legacy_cleaning_deduplicates_before_trimming_keys(spark):
    rows = [
        ("K1", "Bo", None, "Alder", None, "03-04-2021"),
        ("K1", "Al ", "al@mail.test", None, None, "bad"),
        (" K1 ", "Cy", None, None, None, "2021-04-03"),
        ("  ", "Di", None, None, None, None),
        (None, "Ed", None, None, None, None),
    ]
    raw = create_df(spark, dict.fromkeys(CUSTOMERS.columns, "string"), rows)
    expected = [
        ("K1", "Al", "al@mail.test", None, None, None),
        ("K1", "Cy", None, None, None, date(2021, 4, 3)),
        ("", "Di", None, None, None, None),
    ]
    assert_same_rows(silver.clean_in_legacy_order(raw, CUSTOMERS), expected)
    assert_same_rows(silver.clean(raw, CUSTOMERS), expected[:1])


def test_salting_preserves_column_pruning_and_predicate_pushdown_on_fact_scan(
    medium, like_a_cluster
):
    plan = physical_plan(
        Star.stored(build_temp_gold_warehouse(medium))
        .daily("customer_id")
        .select("customer_id")
    )
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and "sale_id" in line
    )
    assert "_salt" in plan
    assert "IsNotNull(sale_date)" in scan and scan.endswith(
        "struct<sale_id:bigint,sale_date:date,customer_sk:bigint>"
    )


def test_fact_load_without_broadcast_scans_sales_once_to_sample_and_once_to_load(
    spark, small, like_a_cluster
):
    warehouse = build_temp_gold_warehouse(small)
    rows_scanned = spark.sparkContext.accumulator(0)
    sales = materialize(clean_input(small, SALES))

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    load_fact(warehouse, sales.mapInArrow(count_rows, sales.schema))
    assert rows_scanned.value == 2 * sales.count()


def test_period_filter_prunes_month_partitions(small):
    warehouse = build_temp_gold_warehouse(small)
    period = (date(2025, 12, 30), date(2026, 1, 2))
    sales = Star.stored(warehouse, period).fact
    assert {Path(file).parent.name for file in sales.inputFiles()} == {
        "sale_month=2025-12",
        "sale_month=2026-01",
    }
    assert_same_rows(
        sales,
        warehouse.fact.read().filter("sale_date BETWEEN '2025-12-30' AND '2026-01-02'"),
    )
