"""Test reports against hand-computed values and against each other, using synthetic sales data."""

from datetime import date, datetime

import pytest

from starhouse.plans.star import Star
from starhouse.reports.products import monthly_category_growth, revenue_bridge
from starhouse.sources.inputs import Inputs
from tests.awkward_inputs import write_inputs
from tests.support import assert_same_rows


def test_revenue_bridge_matches_hand_computed_values(spark, tmp_path):
    sales = [
        (2025, "P1", 4, 10),
        (2026, "P1", 6, 11),
        (2025, "P2", 1, 7),
        (2025, "P8", 1, 3),
        (2026, "P9", 2, 4),
    ]
    tables = {
        "raw_products": [
            (1, "P1", "Lamp", "Light", "10"),
            (2, "P2", "Bulb", "Light", "7"),
        ],
        "raw_sales": [
            (
                sale_id,
                f"{year}-03-09",
                "C",
                product,
                "S",
                str(units),
                str(price),
                datetime(2026, 6, 1),
            )
            for sale_id, (year, product, units, price) in enumerate(sales)
        ],
    }
    bridge_df = revenue_bridge(
        Star.from_inputs(Inputs(spark, write_inputs(tmp_path, tables)))
    )
    march = date(2026, 3, 1)
    expected = [
        ("Light", march, 47.0, 20.0, 6.0, -7.0, 0.0, 66.0),
        (None, march, 3.0, 0.0, 0.0, 0.0, 5.0, 8.0),
    ]
    assert_same_rows(bridge_df, expected)


def test_revenue_bridge_reconciles_with_growth_report(medium):
    star = Star.from_inputs(medium)
    bridge_rows = revenue_bridge(star).collect()
    growth_df = (
        monthly_category_growth(star).filter("sale_month >= '2026-01-01'").fillna(0)
    )
    shared_columns = ["category", "sale_month", "prior_year_sales", "total_sales"]
    # The bridge also includes categories with prior-year sales but no current sales.
    rows_with_sales = [
        [row[column] for column in shared_columns]
        for row in bridge_rows
        if row.total_sales
    ]
    assert_same_rows(
        rows_with_sales, growth_df.filter("total_sales != 0").select(*shared_columns)
    )
    assert [sum(row[2:-1]) for row in bridge_rows] == pytest.approx(
        [row.total_sales for row in bridge_rows], abs=0.03
    )
