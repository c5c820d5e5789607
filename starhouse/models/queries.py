"""Named queries that run each model on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import PRODUCTS, SALES
from starhouse.models import (
    categories,
    demand,
    elasticity,
    recommendations,
    repeat_purchase,
    segments,
)
from starhouse.plans.silver import clean_input
from starhouse.plans.star import Star
from starhouse.reports.customers import rfm_measures
from starhouse.sources.inputs import Inputs


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(rfm_measures(_load_star(spark, source_dir)))


def repeat_purchase_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's predicted purchase probability and actual outcome for the last 90 days."""
    return repeat_purchase.backtest(_load_star(spark, source_dir).daily("customer_id"))


def store_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily forecast and actual units per store for the last four weeks."""
    return demand.backtest(_load_star(spark, source_dir).daily("store_id"))


def product_recommendations(
    spark: SparkSession, source_dir: str, held_out_days: int = 90
) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the most recent days for evaluation."""
    return recommendations.recommend(
        recommendations.build_training_baskets(
            _load_star(spark, source_dir), held_out_days
        )
    )


def product_category_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict categories from product names for uncategorized products and a held-out test set."""
    return categories.impute_and_evaluate(
        clean_input(Inputs(spark, source_dir), PRODUCTS)
    )


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    inputs = Inputs(spark, source_dir)
    return elasticity.estimate_price_elasticity(
        clean_input(inputs, SALES), clean_input(inputs, PRODUCTS)
    )


def _load_star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_inputs(Inputs(spark, source_dir))
