"""Test sketches and samples against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starhouse.model import SALES
from starhouse.plans.silver import clean_input
from starhouse.quality import queries as quality
from starhouse.quality.sales_checks import audit_sample
from starhouse.reports import queries as reports
from tests.support import run_reference_query, assert_same_rows, collect_rows


@pytest.fixture(params=["medium", "awkward"])
def inputs(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_customers_is_within_tolerance_at_every_rollup_level(
    spark, inputs
):
    exact_rows = run_reference_query(
        inputs,
        "SELECT ['state_month', 'state', NULL, 'all'][grouping(store_state, sale_month) + 1], store_state, sale_month,"
        " count(*), count(DISTINCT customer_id)"
        " FROM exact_summary WHERE customer_id IS NOT NULL GROUP BY ROLLUP (store_state, sale_month)",
    )
    exact_counts = {row[:4]: row[4] for row in exact_rows}
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(reports.approx_unique_customers(spark, inputs.folder))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - count) <= max(2, 0.05 * count)
        for group, count in exact_counts.items()
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, inputs):
    exact_rows = run_reference_query(
        inputs,
        "SELECT category, list(sales_amount ORDER BY sales_amount)"
        " FROM sales_summary WHERE sales_amount IS NOT NULL GROUP BY category",
    )
    amounts_by_category = dict(exact_rows)
    for category, count, *quantiles in collect_rows(
        reports.approx_amount_quantiles(spark, inputs.folder)
    ):
        amounts = amounts_by_category.pop(category)
        rank_tol = 0.001 * count + 1
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for q, amount in zip((0.5, 0.9, 0.99), quantiles):
            assert amount in amounts
            assert (
                bisect_left(amounts, amount) + 1 - rank_tol
                <= q * count
                <= bisect_right(amounts, amount) + rank_tol
            )
    assert not amounts_by_category


def test_audit_sample_has_exact_sizes_and_weights(spark, inputs):
    sample = quality.sales_audit_sample(spark, inputs.folder)
    expected = run_reference_query(
        inputs,
        "SELECT store_id, count(*) / ceil(count(*) / 100), ceil(count(*) / 100)::BIGINT FROM silver_sales GROUP BY 1",
    )
    assert_same_rows(sample.groupBy("store_id", "sample_weight").count(), expected)


def test_audit_sample_is_subset_of_sales_unbiased_by_sale_order(spark, medium):
    sample = quality.sales_audit_sample(spark, medium.folder)
    sales = run_reference_query(
        medium,
        "SELECT sale_id, store_id, sale_date, sales_amount, sale_id < median(sale_id) OVER (PARTITION BY store_id)"
        " FROM silver_sales",
    )
    is_early = {row[:4]: row[4] for row in sales}
    sampled_rows = collect_rows(sample.drop("sample_weight"))
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert 0.4 < sum(is_early[row] for row in sampled_rows) / len(sampled_rows) < 0.6


def test_audit_sample_depends_on_seed_but_not_partitioning(small):
    sales = clean_input(small, SALES)
    sampled_rows = collect_rows(audit_sample(sales, seed=1))
    assert_same_rows(audit_sample(sales.repartition(7), seed=1), sampled_rows)
    assert set(collect_rows(audit_sample(sales, seed=2))) != set(sampled_rows)
