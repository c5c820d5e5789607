"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln, regr_intercept, regr_slope, when

from starhouse.operators.skew import Probe, lookup

# Mathematically equal ratios, such as 0.9 / 1 and 2.7 / 3, can differ due to floating-point rounding.
_RATIO_EPSILON = 1e-15


def estimate_price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least squares regression of ln(quantity) on ln(unit price / list price) for each category.

    The slope is the ``elasticity``. Slope and intercept are null if the price ratio is constant.
    Only sales with a positive quantity, unit price and list price are included.
    """
    list_prices = products.select("product_id", "category", "price")
    priced_sales = lookup(
        sales, list_prices, "product_id", "inner", Probe(sales, "sale_id")
    )
    price_ratio = col("unit_price") / col("price")
    x, y = ln(price_ratio), ln("quantity")
    has_price_variation = F.max(price_ratio) > F.min(price_ratio) * (1 + _RATIO_EPSILON)
    return (
        priced_sales.filter("quantity > 0 AND unit_price > 0 AND price > 0")
        .groupBy("category")
        .agg(
            count("*").alias("sale_count"),
            when(has_price_variation, regr_slope(y, x)).alias("elasticity"),
            when(has_price_variation, regr_intercept(y, x)).alias("intercept"),
        )
    )
