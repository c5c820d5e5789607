"""Approximate metrics computed from fixed-size sketches, which avoid shuffling the underlying rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
)

from starhouse.functions.columns import month_start
from starhouse.plans.star import Star

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketches(star: Star, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of known customers for each store state and month.

    Distinct counts are not additive, but sketches can be merged. With ``2 ** precision`` registers
    the standard error is ``1.04 / sqrt(registers)``, or 0.8% by default.
    """
    return (
        star.sales("store_state", "customer_id")
        .filter(isnotnull("customer_id"))
        .groupBy("store_state", month_start("sale_date").alias("sale_month"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("customer_id", precision).alias("customers"),
        )
    )


def unique_customers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per state and month, per state, and overall."""
    grain = (
        when(grouping("store_state") == 1, "all")
        .when(grouping("sale_month") == 1, "state")
        .otherwise("state_month")
    )
    return (
        sketches_df.rollup("store_state", "sale_month")
        .agg(
            grain.alias("grain"),
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
        )
        .select(
            "grain", "store_state", "sale_month", "transactions", "unique_customers"
        )
    )


def amount_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per category, with relative rank error within ``1 / accuracy``."""
    return (
        star.sales("category")
        .filter(isnotnull("sales_amount"))
        .groupBy("category")
        .agg(
            count("*").alias("amount_count"),
            percentile_approx(
                "sales_amount", list(_QUANTILES.values()), accuracy
            ).alias("found"),
        )
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("found")
    )
