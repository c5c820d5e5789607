"""Headline business KPIs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    get,
    grouping_id,
    isnotnull,
    lag,
    zeroifnull,
)

from starhouse.functions.columns import any_of, month_start
from starhouse.functions.money import average_money, to_money
from starhouse.operators.sizing import estimate_task_count
from starhouse.plans.star import Star

_CUBE_GROUPING_BITS = {"store_state": 4, "category": 2, "sale_month": 1}
# Each task buffers its rows in three sorts at once, so partitions must be smaller than for a join.
_CUSTOMER_FLAG_GROWTH_FACTOR = 12


def overall(star: Star) -> DataFrame:
    """Return one row of overall KPIs. Sales to unknown customers count in every metric but ``unique_customers``."""
    return star.totals("customer_id").agg(
        zeroifnull(F.sum("transactions")).alias("total_transactions"),
        F.sum("units_sold").alias("total_units_sold"),
        to_money(F.sum("amount")).alias("total_sales"),
        average_money(F.sum("amount"), F.sum("amount_count")).alias(
            "average_transaction_value"
        ),
        F.count("customer_id").alias("unique_customers"),
    )


def sales_by_category(star: Star) -> DataFrame:
    """Return units sold and revenue per product category, highest revenue first."""
    totals = star.totals("category").select(
        "category", "units_sold", to_money("amount").alias("total_sales")
    )
    return _sort_by_sales_desc(totals, "category")


def sales_by_state(star: Star) -> DataFrame:
    """Return revenue per store state, highest first."""
    totals = star.totals("store_state").withColumnRenamed("store_state", "state")
    return _sort_by_sales_desc(
        totals.select("state", to_money("amount").alias("total_sales")), "state"
    )


def top_customers(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by revenue. Unknown customers are ranked as one group with a null ID."""
    customer_cols = ("customer_id", "customer_name")
    totals = star.totals(*customer_cols).select(
        *customer_cols, to_money("amount").alias("total_sales")
    )
    return _sort_by_sales_desc(totals, *customer_cols).limit(count)


def cube(star: Star) -> DataFrame:
    """Compute KPIs for every combination of store state, category and month, including all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4 for state, 2 for category, 1 for month).
    It distinguishes subtotals from groups whose dimension value is actually null.

    A cube with a distinct count would shuffle every sale eight times. Instead, each customer is flagged
    once per group they purchased in. This makes all measures additive, so only small pre-aggregates are cubed.
    The partition count for flagging scales with the fact table to keep memory per task constant.
    """
    customer_flags = _distinct_customer_flags()
    num_partitions = max(
        estimate_task_count(star.fact, _CUSTOMER_FLAG_GROWTH_FACTOR),
        star.fact.sparkSession.sparkContext.defaultParallelism,
    )
    measures = ["transactions", "units_sold", "amount", *customer_flags]
    base_totals = (
        star.sales("store_state", "category", "customer_id")
        .withColumn("sale_month", month_start("sale_date"))
        .groupBy("customer_id", *_CUBE_GROUPING_BITS)
        .agg(
            F.count("*").alias("transactions"),
            F.sum("quantity").alias("units_sold"),
            F.sum("amount").alias("amount"),
        )
        .repartition(num_partitions, "customer_id")
        .withColumns(customer_flags)
        .groupBy(*_CUBE_GROUPING_BITS)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    rollup_level = grouping_id().cast("bigint").alias("rollup_level")
    return (
        base_totals.cube(*_CUBE_GROUPING_BITS)
        .agg(rollup_level, *[F.sum(name).alias(name) for name in measures])
        .select(
            "rollup_level",
            *_CUBE_GROUPING_BITS,
            "transactions",
            "units_sold",
            to_money("amount").alias("total_sales"),
            get(array(*customer_flags), col("rollup_level").cast("int")).alias(
                "unique_customers"
            ),
        )
    )


def _distinct_customer_flags() -> dict[str, Column]:
    """Build one flag per rollup level, in level order: 1 on a known customer's first row in each group, else 0.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts cover all eight levels.
    Each window partition has at most one row per cube cell, regardless of the customer's purchase count.
    """
    dimensions, flags = list(_CUBE_GROUPING_BITS), {}
    for rotation in range(len(dimensions)):
        sort_cols = dimensions[rotation:] + dimensions[:rotation]
        window = Window.partitionBy("customer_id").orderBy(*sort_cols)
        for prefix_len in range(len(sort_cols) + 1):
            group_cols = ("customer_id", *sort_cols[:prefix_len])
            is_first = any_of(
                ~lag(name).over(window).eqNullSafe(col(name)) for name in group_cols
            )
            flags[sum(_CUBE_GROUPING_BITS[name] for name in sort_cols[prefix_len:])] = (
                is_first & isnotnull("customer_id")
            )
    return {f"customers_{level}": flags[level].cast("int") for level in sorted(flags)}


def _sort_by_sales_desc(totals: DataFrame, *tiebreakers: str) -> DataFrame:
    return totals.orderBy(
        desc_nulls_last("total_sales"), *map(asc_nulls_last, tiebreakers)
    )


HEADLINE_KPIS = {
    "overall": overall,
    "sales_by_category": sales_by_category,
    "sales_by_state": sales_by_state,
    "top_customers": top_customers,
}
