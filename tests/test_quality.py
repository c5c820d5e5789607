"""Tests for blocking data quality checks, the quarantine and row-level sales checks."""

from datetime import date

import pytest

from starhouse.model import SALES
from starhouse.plans.silver import clean_input, with_amount
from starhouse.quality import reconciliation
from starhouse.quality.sales_checks import match_returns
from tests.support import assert_same_rows, create_df


def test_quarantine_preserves_raw_rows(awkward, like_a_cluster):
    raw_df = awkward.read("raw_sales")
    quarantined_df = reconciliation.find_dropped_sales(raw_df).select("delivered.*")
    assert quarantined_df.exceptAll(raw_df).isEmpty()
    assert (
        quarantined_df.count() + clean_input(awkward, SALES).count() == raw_df.count()
    )


def test_match_returns_assigns_first_applicable_status(spark):
    # Synthetic sales: (sale ID, day in January, customer, product, quantity, price).
    purchases = [(1, 1, "A", "P", 9, 9.0), (2, 5, "A", "P", 3, 10.0)]
    purchases += [(3, 5, "A", "Q", 1, None), (4, 1, "CU1", "P", 5, 1.0)]
    returns = {
        (10, 2, "A", "P", -1, 9.5): (1, 1, "over_refunded"),
        (11, 5, "A", "P", -2, 10.0): (2, 0, "matched"),
        (12, 7, "A", "P", -2, 10.0): (2, 2, "excess_units"),
        (13, 6, "A", "Q", -1, 4.0): (3, 1, "unknown_price"),
        (14, 4, "A", "Q", -1, 4.0): (None, None, "no_purchase"),
        (15, 9, "CU1", "P", -1, 1.0): (None, None, "untraceable"),
        (16, None, "A", "P", -1, 1.0): (None, None, "untraceable"),
    }
    sales = [*purchases, *returns]
    rows = [
        (sale_id, day and date(2026, 1, day), customer, product, "S", *rest)
        for sale_id, day, customer, product, *rest in sales
    ]
    matched_df = match_returns(with_amount(create_df(spark, SALES.types, rows)))
    expected = [(sale[0], *outcome) for sale, outcome in returns.items()]
    assert_same_rows(
        matched_df.select("sale_id", "purchase_id", "days_kept", "status"), expected
    )


def test_finds_gaps_between_raw_sale_ids(spark):
    raw_df = create_df(spark, "sale_id bigint", zip([5, 3, 3, None, 6, 2**40, 10]))
    assert_same_rows(
        reconciliation.find_sale_id_gaps(raw_df),
        [(4, 4, 1), (7, 9, 3), (11, 2**40 - 1, 2**40 - 11)],
    )
