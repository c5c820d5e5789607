"""Query entry points that run the history jobs on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.history import as_of, audit, replay
from starhouse.model import CUSTOMERS, DIM_CUSTOMER, PRODUCTS, RUN_DATE, SALES
from starhouse.plans.gold import build_dimension
from starhouse.plans.silver import clean, clean_input
from starhouse.plans.trial import build_temp_dimension_warehouse
from starhouse.plans.warehouse import Warehouse, store
from starhouse.sources.inputs import Inputs
from starhouse.sources.tables import Table


def scd2_replay_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the customer dimension with a version for every dated address change."""
    inputs = Inputs(spark, source_dir)
    table = _load_customer_dimension(inputs)
    return store(
        table, replay.replay_moves(table.read(), inputs.read("customer_moves"))
    )


def scd2_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all current-flag and validity-interval violations in the legacy dimension."""
    return audit.find_scd_violations(
        _read_legacy_versions(spark, source_dir), DIM_CUSTOMER
    )


def scd2_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair and store the legacy dimension with contiguous intervals and one current row per customer."""
    table = Warehouse.temporary(spark).dimension(DIM_CUSTOMER)
    return audit.repair_and_overwrite(
        table, _read_legacy_versions(spark, source_dir), DIM_CUSTOMER
    )


def latest_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's latest version in the legacy dimension."""
    return audit.get_latest_versions(
        _read_legacy_versions(spark, source_dir), DIM_CUSTOMER
    )


def customer_key_remap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store a mapping from legacy surrogate keys to those rebuilt from the customer master."""
    rebuilt = build_dimension(
        clean_input(Inputs(spark, source_dir), CUSTOMERS), DIM_CUSTOMER
    )
    table = Warehouse.temporary(spark).table("gold", "customer_key_remap")
    return store(
        table,
        audit.build_surrogate_key_mapping(
            _read_legacy_versions(spark, source_dir), rebuilt, DIM_CUSTOMER
        ),
    )


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the list price history from the product master and its change feed."""
    inputs = Inputs(spark, source_dir)
    table = Warehouse.temporary(spark).table("gold", "product_price_history")
    return store(
        table,
        replay.build_price_history(
            clean_input(inputs, PRODUCTS), inputs.read("product_updates")
        ),
    )


def sales_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sale with the customer's surrogate key and address as of the sale date."""
    sales = clean_input(Inputs(spark, source_dir), SALES)
    sales = sales.select("sale_id", "sale_date", "customer_id", "sales_amount")
    sales_as_of = as_of.join_customer_as_of_sale(
        sales, _read_legacy_versions(spark, source_dir), ["city", "state"]
    )
    return sales_as_of.select(
        "sale_id",
        "sale_date",
        "customer_id",
        "customer_sk",
        "city",
        "state",
        "sales_amount",
    )


def sales_by_state_then_and_now(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's state at the time of sale and by their current state."""
    sales = clean_input(Inputs(spark, source_dir), SALES)
    return as_of.sales_by_historical_and_current_state(
        sales, _read_legacy_versions(spark, source_dir)
    )


def customers_at_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the customers in each state at the end of every month."""
    return as_of.month_end_customer_counts(_read_legacy_versions(spark, source_dir))


def state_migration_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count gross and net customer moves between each pair of states."""
    return as_of.migration_flows(_read_legacy_versions(spark, source_dir))


def _load_customer_dimension(inputs: Inputs) -> Table:
    return build_temp_dimension_warehouse(inputs, DIM_CUSTOMER).dimension(DIM_CUSTOMER)


def _read_legacy_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Inputs(spark, source_dir).read("customer_versions")
