"""Query wrappers for the streaming jobs. Each streams an entire input table into a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import DIM_CUSTOMER, PRODUCTS, SALES, STORES
from starhouse.operators.ordering import add_group_row_number
from starhouse.plans.silver import clean_input
from starhouse.plans.trial import (
    build_temp_dimension_warehouse,
    build_temp_gold_warehouse,
)
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.inputs import Inputs
from starhouse.streaming import monitors, sales
from starhouse.streaming.batches import run_available_now
from starhouse.streaming.moves import maintain_customer_history


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return silver sales built from a stream, with each sale's delivery count and first arrival time."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        sales.maintain_silver_sales(
            warehouse, Inputs(spark, source_dir).stream(SALES.source)
        )
    )
    return sales.live_sales(warehouse).read()


def stream_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales KPIs per day, store state and category, built from the raw sales stream."""
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    products_df = clean_input(inputs, PRODUCTS)
    stores_df = clean_input(inputs, STORES)
    run_available_now(
        sales.maintain_daily_kpis(
            warehouse, inputs.stream(SALES.source), products_df, stores_df
        )
    )
    return sales.daily_kpis(warehouse).read()


def stream_fact_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after streaming the sales change feed into it."""
    inputs = Inputs(spark, source_dir)
    warehouse = build_temp_gold_warehouse(inputs)
    run_available_now(sales.maintain_fact(warehouse, inputs.stream("sales_updates")))
    return warehouse.fact.read()


def stream_scd2_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer dimension after streaming address changes into it, with versions numbered by date."""
    inputs = Inputs(spark, source_dir)
    warehouse = build_temp_dimension_warehouse(inputs, DIM_CUSTOMER)
    run_available_now(
        maintain_customer_history(warehouse, inputs.stream("customer_moves"))
    )
    versions_df = warehouse.dimension(DIM_CUSTOMER).read()
    return add_group_row_number(
        versions_df, "customer_id", ["effective_date", "customer_sk"], "version_no"
    )


def stream_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return counts of delivered, late and undated rows per arrival hour."""
    table = Warehouse.temporary(spark).table("gold", "late_arrivals")
    run_available_now(
        monitors.monitor_lateness(Inputs(spark, source_dir).stream(SALES.source), table)
    )
    return table.read()


def stream_store_uptime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's delivery sessions. Gaps between sessions are feed outages."""
    table = Warehouse.temporary(spark).table("gold", "store_uptime")
    run_available_now(
        monitors.monitor_uptime(Inputs(spark, source_dir).stream(SALES.source), table)
    )
    return table.read()
