"""Market basket analysis queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.baskets import affinity
from starhouse.model import SALES
from starhouse.plans.silver import clean_input
from starhouse.sources.inputs import Inputs


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with confidence and lift."""
    return affinity.find_frequent_pairs(_load_baskets(spark, source_dir))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return itemsets of two or more products found in at least three baskets, with support of at least 1/5,000."""
    return affinity.find_frequent_itemsets(_load_baskets(spark, source_dir))


def product_centrality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return affinity.compute_centrality(product_pairs(spark, source_dir))


def _load_baskets(spark: SparkSession, source_dir: str) -> affinity.Baskets:
    return affinity.Baskets.from_sales(clean_input(Inputs(spark, source_dir), SALES))
