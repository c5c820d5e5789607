"""Query entry points for the incremental jobs. Each loads a temporary warehouse and applies a feed to it."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from starhouse.history.replay import replay_moves
from starhouse.incremental import dimensions, facts, totals
from starhouse.incremental.run import run_increment
from starhouse.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSIONS,
    RUN_DATE,
    SALES,
)
from starhouse.plans.gold import load_dimensions, load_fact, load_gold
from starhouse.plans.silver import clean, clean_input, load_silver_table
from starhouse.plans.star import Star
from starhouse.plans.trial import (
    build_temp_dimension_warehouse,
    build_temp_gold_warehouse,
)
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.inputs import Inputs


def warehouse_incremental_run(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply the product, customer and sales change feeds in one load and return a denormalized row per sale."""
    inputs = Inputs(spark, source_dir)
    feeds = map(inputs.read, ("product_updates", "customer_moves", "sales_updates"))
    with Warehouse.temporary_in_catalog(spark) as warehouse:
        load_gold(warehouse, partial(clean_input, inputs))
        run_increment(warehouse, *feeds, run_date)
    dimension_columns = [
        "customer_sk",
        *(name for dimension in DIMENSIONS for name in dimension.shown),
    ]
    sales = Star.stored(warehouse).sales("sale_id", *dimension_columns, "unit_price")
    return sales.select(
        "sale_id",
        "sale_date",
        *dimension_columns,
        "quantity",
        "unit_price",
        "sales_amount"
    )


def fact_merge_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after merging the feed's new, corrected and voided sales."""
    inputs = Inputs(spark, source_dir)
    warehouse = build_temp_gold_warehouse(inputs)
    facts.merge_updates(warehouse, inputs.read("sales_updates"))
    return warehouse.fact.read()


def fact_month_rewrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each month of the fact table before and after the merge, flagging rewritten partitions."""
    inputs = Inputs(spark, source_dir)
    warehouse = build_temp_gold_warehouse(inputs)
    before = warehouse.fact.read()
    rewritten_months = facts.merge_updates(warehouse, inputs.read("sales_updates"))
    return facts.compare_months(before, warehouse.fact.read(), rewritten_months)


def fact_rebind_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after backfilling customer history and re-keying each sale as of its sale date."""
    inputs = Inputs(spark, source_dir)
    warehouse = build_temp_gold_warehouse(inputs)
    customers = warehouse.dimension(DIM_CUSTOMER)
    customers.replace(replay_moves(customers.read(), inputs.read("customer_moves")))
    facts.reassign_customer_keys(warehouse)
    return warehouse.fact.read()


def daily_totals_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the sales updates and return the daily store totals, refreshed incrementally from the changed sales."""
    inputs = Inputs(spark, source_dir)
    warehouse = build_temp_gold_warehouse(inputs)
    totals.merge_and_refresh(warehouse, inputs.read("sales_updates"))
    return totals.daily_store_totals(warehouse).read()


def dim_product_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each product's latest catalogue update and return the dimension with each row's ``action``."""
    inputs = Inputs(spark, source_dir)
    warehouse = build_temp_dimension_warehouse(inputs, DIM_PRODUCT)
    return dimensions.upsert_products(warehouse, inputs.read("product_updates"))


def inferred_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customers inferred from sales, backfilled from the later extract where available."""
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    load_dimensions(warehouse, partial(clean_input, inputs))
    sales = load_silver_table(warehouse, inputs.read(SALES.source), SALES)
    dimensions.add_inferred_members(warehouse, sales)
    load_fact(warehouse, sales)
    dimensions.backfill_inferred_members(
        warehouse, clean(inputs.read("customer_extract"), CUSTOMERS)
    )
    return dimensions.inferred_customers(warehouse)
