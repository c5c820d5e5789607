"""Query entry points that run the data quality checks on a source directory."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import CUSTOMERS, DIMENSIONS, ENTITIES, PRODUCTS, SALES
from starhouse.operators.frames import run_concurrently, union_labelled
from starhouse.plans.gold import build_dimension
from starhouse.plans.silver import clean_input, first_list_prices
from starhouse.plans.trial import build_temp_gold_warehouse
from starhouse.plans.warehouse import Warehouse, store
from starhouse.quality import reconciliation, sales_checks
from starhouse.sources.inputs import Inputs
from starhouse.sources.scratch import materialize


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the sales rows dropped by the silver load and return them with their rejection reasons."""
    dropped_df = reconciliation.find_dropped_sales(
        Inputs(spark, source_dir).read(SALES.source)
    )
    return store(
        Warehouse.temporary(spark).table("silver", "sales_quarantine"), dropped_df
    ).drop("delivered")


def sale_id_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ranges of sale IDs missing from the source data."""
    return reconciliation.find_sale_id_gaps(
        Inputs(spark, source_dir).read(SALES.source)
    )


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile monthly sales row counts and amounts from source to fact table, raising on any mismatch."""
    inputs = Inputs(spark, source_dir)
    return reconciliation.reconcile(
        inputs.read(SALES.source), build_temp_gold_warehouse(inputs).fact.read()
    )


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer, product and store IDs found in sales but not in the master data, with their revenue."""
    inputs = Inputs(spark, source_dir)
    master_dfs = {
        dimension: clean_input(inputs, dimension.entity) for dimension in DIMENSIONS
    }
    return sales_checks.find_orphan_keys(clean_input(inputs, SALES), master_dfs)


def members_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customers, products and stores not referenced by any sale."""
    inputs = Inputs(spark, source_dir)
    dim_dfs = run_concurrently(
        spark, lambda d: build_dimension(clean_input(inputs, d.entity), d), DIMENSIONS
    )
    return sales_checks.find_members_without_sales(
        clean_input(inputs, SALES), dict(zip(DIMENSIONS, dim_dfs))
    )


def sales_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers whose sales predate their signup, and by how many days."""
    inputs = Inputs(spark, source_dir)
    return sales_checks.find_sales_before_signup(
        clean_input(inputs, SALES), clean_input(inputs, CUSTOMERS)
    )


def list_price_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each sale's unit price with its product's first list price in the source file."""
    inputs = Inputs(spark, source_dir)
    list_prices_df = first_list_prices(inputs.read(PRODUCTS.source))
    return sales_checks.check_list_prices(clean_input(inputs, SALES), list_prices_df)


def returns_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each return to its original purchase to detect unmatched or excessive refunds."""
    return sales_checks.match_returns(
        materialize(clean_input(Inputs(spark, source_dir), SALES))
    )


def sales_audit_sample(
    spark: SparkSession, source_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic 1% sample of sales, stratified by store, with weights for estimating totals."""
    return sales_checks.audit_sample(
        materialize(clean_input(Inputs(spark, source_dir), SALES)), seed
    )
