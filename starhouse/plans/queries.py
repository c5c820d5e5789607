"""Query entry points that run the load jobs on a source directory, using a temporary warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from starhouse.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    PRODUCTS,
    RUN_DATE,
    SALES,
    STORES,
    Dimension,
    Entity,
)
from starhouse.plans import silver
from starhouse.plans.full_run import run_warehouse
from starhouse.plans.gold import load_gold
from starhouse.plans.star import create_summary_view
from starhouse.plans.trial import (
    build_temp_dimension_warehouse,
    build_temp_gold_warehouse,
)
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.inputs import Inputs


def warehouse_full_run(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full load and return the row count of each of the twelve tables."""
    inputs = Inputs(spark, source_dir)
    with Warehouse.temporary_in_catalog(spark) as warehouse:
        return run_warehouse(
            warehouse, inputs.read_as_stored, run_date, inputs.read("customer_moves")
        )


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one trimmed, typed row per customer."""
    return _silver_table(spark, source_dir, CUSTOMERS)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one trimmed row per product, with a numeric list price."""
    return _silver_table(spark, source_dir, PRODUCTS)


def silver_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one trimmed row per store."""
    return _silver_table(spark, source_dir, STORES)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one typed row per sale with its amount, excluding sales missing any of the four IDs."""
    return _silver_table(spark, source_dir, SALES)


def customers_dedup_before_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers in the legacy order: deduplicate first, then trim."""
    return silver.clean_in_legacy_order(
        Inputs(spark, source_dir).read(CUSTOMERS.source), CUSTOMERS
    )


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's initial version, effective from signup, with surrogate keys 1..N in ID order."""
    return _dimension(spark, source_dir, DIM_CUSTOMER)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product dimension, with surrogate keys 1..N in ID order."""
    return _dimension(spark, source_dir, DIM_PRODUCT)


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the store dimension, with surrogate keys 1..N in ID order."""
    return _dimension(spark, source_dir, DIM_STORE)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned sales with their customer, product and store surrogate keys."""
    return build_temp_gold_warehouse(Inputs(spark, source_dir)).fact.read()


def _silver_table(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    raw_df = Inputs(spark, source_dir).read(entity.source)
    return silver.load_silver_table(Warehouse.temporary(spark), raw_df, entity)


def _dimension(spark: SparkSession, source_dir: str, dimension: Dimension) -> DataFrame:
    return (
        build_temp_dimension_warehouse(Inputs(spark, source_dir), dimension)
        .dimension(dimension)
        .read()
    )
