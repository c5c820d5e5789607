"""Convenience wrappers that run each report against a directory of input tables.

Each query cleans only the inputs it needs. To query a loaded warehouse, pass ``Star.stored(warehouse)`` to
the report functions instead.
"""

from pyspark.sql import DataFrame, SparkSession

from starhouse.plans.star import Star
from starhouse.plans.warehouse import Warehouse, store
from starhouse.reports import customers, estimates, kpis, products, stores
from starhouse.sources.inputs import Inputs


def kpi_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return overall transactions, units sold, revenue, average transaction value and distinct customers."""
    return kpis.overall(_load_star(spark, source_dir))


def kpi_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units sold and revenue per product category, highest revenue first."""
    return kpis.sales_by_category(_load_star(spark, source_dir))


def kpi_sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue per store state, highest first."""
    return kpis.sales_by_state(_load_star(spark, source_dir))


def kpi_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue."""
    return kpis.top_customers(_load_star(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return KPIs by store state, category and month, including all subtotals."""
    return kpis.cube(_load_star(spark, source_dir))


def monthly_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue per category, with month-over-month and year-over-year growth."""
    return products.monthly_category_growth(_load_star(spark, source_dir))


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each category's year-over-year change in monthly revenue into volume, price and range effects."""
    return products.revenue_bridge(_load_star(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 products by revenue in each category."""
    return products.top_per_category(_load_star(spark, source_dir))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.abc_classes(_load_star(spark, source_dir))


def store_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per store, with rolling 7-day and running totals."""
    return stores.daily_series(_load_star(spark, source_dir))


def store_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's KPIs, with its revenue share and rank within its state."""
    return stores.scorecard(_load_star(spark, source_dir))


def store_sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return days on which a store's transaction count is an outlier for that weekday."""
    return stores.unusual_days(_load_star(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(_load_star(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(_load_star(spark, source_dir))


def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct purchasing customers per day and over trailing 7-day and 30-day windows."""
    return customers.rolling_active(_load_star(spark, source_dir))


def approx_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customers at three rollup levels from sketches persisted per store state and month."""
    table = Warehouse.temporary(spark).table("gold", "customer_sketches")
    return estimates.unique_customers(
        store(table, estimates.customer_sketches(_load_star(spark, source_dir)))
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category."""
    return estimates.amount_quantiles(_load_star(spark, source_dir))


def _load_star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_inputs(Inputs(spark, source_dir))
