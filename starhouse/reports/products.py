"""Product and category reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    month,
    when,
    year,
    zeroifnull,
)

from starhouse.functions.columns import month_start, safe_ratio
from starhouse.functions.money import (
    divide_truncated,
    to_money,
    to_money_or_zero,
    round_to_cents,
)
from starhouse.operators.dedup import top_n_per_key
from starhouse.operators.ordering import running_total
from starhouse.plans.star import Star
from starhouse.sources.scratch import materialize


def monthly_category_growth(star: Star) -> DataFrame:
    """Return monthly and year-to-date revenue per category, with month-over-month and year-over-year growth."""
    month_index = year("sale_month") * 12 + month("sale_month")
    month_window = Window.partitionBy("category").orderBy(month_index)
    ytd_window = Window.partitionBy("category", year("sale_month")).orderBy(
        "sale_month"
    )

    def lag_sales(months: int) -> Column:
        return F.max("total_sales").over(month_window.rangeBetween(-months, -months))

    def growth_rate(prior_col: str) -> Column:
        return safe_ratio(col("total_sales") - col(prior_col), col(prior_col))

    return (
        star.sales("category")
        .filter(isnotnull("sale_date"))
        .groupBy("category", month_start("sale_date").alias("sale_month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("total_sales", to_money_or_zero("amount"))
        .withColumns(
            {
                "year_to_date": to_money_or_zero(F.sum("amount").over(ytd_window)),
                "prior_month_sales": lag_sales(1),
                "prior_year_sales": lag_sales(12),
            }
        )
        .withColumns(
            {
                "month_growth": growth_rate("prior_month_sales"),
                "year_growth": growth_rate("prior_year_sales"),
            }
        )
        .drop("amount")
    )


def revenue_bridge(star: Star) -> DataFrame:
    """Decompose the year-over-year change in each category's monthly revenue.

    For products sold in both months, ``volume_effect`` is the change in units at the prior-year average price,
    truncated to cents, and ``price_effect`` is the remainder. The change for other known products goes to
    ``range_effect``, and the change for unknown products to ``unknown_product_effect`` under the null category.
    Only months with sales in both the current and the prior year are included.
    """
    monthly_sales = materialize(
        star.sales("product_id", "category")
        .filter(isnotnull("sale_date"))
        .groupBy("category", "product_id", month_start("sale_date").alias("sale_month"))
        .agg(
            F.sum(when(isnotnull("amount"), col("quantity"))).alias("units"),
            F.sum("amount").alias("amount"),
        )
    )
    prior_year = monthly_sales.withColumnsRenamed(
        {"units": "prior_units", "amount": "prior_amount"}
    )
    prior_year = prior_year.withColumn("sale_month", add_months("sale_month", 12))
    common_months = (
        monthly_sales.select("sale_month")
        .distinct()
        .intersect(prior_year.select("sale_month").distinct())
    )

    revenue_change = col("amount") - col("prior_amount")
    is_known_product = isnotnull("product_id")
    sold_in_both = is_known_product & (col("units") > 0) & (col("prior_units") > 0)
    volume_effect = divide_truncated(
        col("prior_amount") * (col("units") - col("prior_units")), col("prior_units"), 2
    )
    measures = {
        "prior_year_sales": col("prior_amount"),
        "volume_effect": when(sold_in_both, volume_effect),
        "price_effect": when(sold_in_both, revenue_change - volume_effect),
        "range_effect": when(is_known_product & ~sold_in_both, revenue_change),
        "unknown_product_effect": when(~is_known_product, revenue_change),
        "total_sales": col("amount"),
    }
    return (
        monthly_sales.unionByName(prior_year, allowMissingColumns=True)
        .groupBy("category", "product_id", "sale_month")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("units", "amount", "prior_units", "prior_amount")
            ]
        )
        .groupBy("category", "sale_month")
        .agg(
            *[
                to_money_or_zero(F.sum(measure)).alias(name)
                for name, measure in measures.items()
            ]
        )
        .join(common_months, "sale_month", "semi")
        .select("category", "sale_month", *measures)
    )


def top_per_category(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue in each category, breaking ties by lowest product ID."""
    totals = star.totals("category", "product_id", "product_name").filter(
        isnotnull("product_id")
    )
    order_by = [desc_nulls_last("total_sales"), "product_id"]
    ranked = top_n_per_key(
        totals.withColumn("total_sales", to_money("amount")),
        ["category"],
        order_by,
        count,
        "sales_rank",
    )
    return ranked.select(
        "category",
        "sales_rank",
        "product_id",
        "product_name",
        "units_sold",
        "total_sales",
    )


def abc_classes(star: Star, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    totals = (
        star.totals("product_id")
        .select("product_id", round_to_cents("amount").alias("own"))
        .filter(isnotnull("product_id") & (col("own") > 0))
    )
    ranked = running_total(totals, [desc("own"), "product_id"], "own")
    scaled_preceding_total = (col("running_total") - col("own")) * 100
    abc_class = (
        when(scaled_preceding_total < col("grand_total") * a_percent, "A")
        .when(scaled_preceding_total < col("grand_total") * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        to_money("own").alias("total_sales"),
        col("place").alias("sales_rank"),
        safe_ratio(col("running_total"), col("grand_total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
