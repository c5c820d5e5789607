"""Store reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofweek,
    explode,
    greatest,
    lit,
    median,
    rank,
    sequence,
    when,
    zeroifnull,
)

from starhouse.functions.columns import date_literal, safe_ratio
from starhouse.functions.money import to_money_or_zero, round_to_cents
from starhouse.model import DIM_STORE
from starhouse.operators.frames import repartition_by
from starhouse.plans.star import Star
from starhouse.sources.scratch import materialize


def daily_series(star: Star) -> DataFrame:
    """Return gap-filled daily revenue per store over the full sales date range, with 7-day and running totals."""
    daily_totals = materialize(
        star.sales("store_id")
        .groupBy("store_id", "sale_date")
        .agg(count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    start_date, end_date = map(
        date_literal, daily_totals.agg(F.min("sale_date"), F.max("sale_date")).first()
    )
    stores = repartition_by(star.read_dimension(DIM_STORE), "store_id")
    date_spine = stores.select(
        "store_id", explode(sequence(start_date, end_date)).alias("sale_date")
    )
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    return date_spine.join(daily_totals, ["store_id", "sale_date"], "left").select(
        "store_id",
        "sale_date",
        zeroifnull("transactions").alias("transactions"),
        to_money_or_zero("amount").alias("total_sales"),
        to_money_or_zero(F.sum("amount").over(store_window.rowsBetween(-6, 0))).alias(
            "sales_7_days"
        ),
        to_money_or_zero(F.sum("amount").over(store_window)).alias("running_sales"),
    )


def scorecard(star: Star) -> DataFrame:
    """Return each store's KPIs, with its revenue share and rank within its state."""
    store_totals = (
        star.sales("store_id", "customer_id")
        .groupBy("store_id")
        .agg(
            count("*").alias("transactions"),
            count_distinct("customer_id").alias("unique_customers"),
            F.sum("amount").alias("amount"),
        )
    )
    stores = star.read_dimension(DIM_STORE).select("store_id", "state")
    revenue = zeroifnull(round_to_cents("amount"))
    state_window = Window.partitionBy("state")
    return stores.join(store_totals, "store_id", "left").select(
        "store_id",
        "state",
        zeroifnull("transactions").alias("transactions"),
        zeroifnull("unique_customers").alias("unique_customers"),
        to_money_or_zero("amount").alias("total_sales"),
        safe_ratio(revenue, F.sum(revenue).over(state_window)).alias("state_share"),
        rank()
        .over(state_window.orderBy(revenue.desc()))
        .cast("bigint")
        .alias("state_rank"),
    )


def unusual_days(star: Star, tolerance: float = 4.0) -> DataFrame:
    """Return days on which a store's transaction count is an outlier for that weekday.

    An outlier differs from the store's weekday median by more than ``tolerance`` times the median absolute
    deviation (MAD), which is robust to the outliers themselves. The threshold uses a minimum MAD of one transaction.
    """
    weekday_window = Window.partitionBy("store_id", "weekday")
    deviation = col("transactions") - col("median_transactions")
    return (
        star.daily("store_id")
        .select(
            "store_id",
            "sale_date",
            "transactions",
            dayofweek("sale_date").alias("weekday"),
        )
        .withColumn("median_transactions", median("transactions").over(weekday_window))
        .withColumn("median_deviation", median(F.abs(deviation)).over(weekday_window))
        .filter(F.abs(deviation) > tolerance * greatest("median_deviation", lit(1.0)))
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
        .drop("weekday")
    )
