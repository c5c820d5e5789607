"""Update dimensions in place while keeping their surrogate keys stable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, lit, struct, zeroifnull

from starhouse.functions.columns import any_field_differs
from starhouse.model import DIM_CUSTOMER, DIM_PRODUCT, PRODUCTS, Dimension
from starhouse.operators.dedup import first_per_key
from starhouse.operators.merge import update_where
from starhouse.operators.ordering import add_row_number
from starhouse.plans.gold import get_max_surrogate_key, open_validity_columns
from starhouse.plans.silver import cast_and_drop_missing_ids
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.scratch import materialize
from starhouse.sources.tables import Table


def upsert_members(table: Table, updates: DataFrame, dimension: Dimension) -> DataFrame:
    """Update existing members and insert new ones (SCD Type 1). Expects one cleaned row per key.

    Returns the full dimension with each row's ``action``: inserted, updated or unchanged.
    """
    key = dimension.key
    attributes = dimension.attributes
    existing = table.read()
    is_updated = isnotnull("new") & any_field_differs("old", "new", attributes)
    joined = existing.withColumns(
        {"old": struct(*attributes), "action": lit("unchanged")}
    ).join(updates.select(key, struct(*attributes).alias("new")), key, "left")
    assignments = {name: col("new")[name] for name in attributes}
    updated = update_where(
        joined, is_updated, {**assignments, "action": lit("updated")}
    )
    new_members = (
        updates.select(key, *attributes)
        .join(existing, key, "anti")
        .withColumn("action", lit("inserted"))
    )
    inserted = add_row_number(
        new_members,
        [key],
        dimension.surrogate,
        after=get_max_surrogate_key(existing, dimension),
    )
    merged = materialize(
        updated.select(*dimension.columns, "action").unionByName(inserted)
    )
    table.replace(merged.drop("action"))
    return merged


def upsert_products(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert each product's latest catalogue update, by ``changed_on`` (nulls are oldest), then ``update_id``."""
    updates = cast_and_drop_missing_ids(feed, PRODUCTS, "changed_on", "update_id")
    latest_updates = first_per_key(
        updates, ["product_id"], [desc("changed_on"), desc("update_id")]
    )
    return upsert_members(warehouse.dimension(DIM_PRODUCT), latest_updates, DIM_PRODUCT)


def add_inferred_members(warehouse: Warehouse, sales: DataFrame) -> None:
    """Insert a placeholder for each customer with sales but no dimension row, so their facts get a surrogate key.

    A registry table tracks the inferred rows, since a real customer may also have null attributes. It is
    written first, so a retry after a failure between the two writes assigns the same keys.
    """
    table = warehouse.dimension(DIM_CUSTOMER)
    registry = _inferred_customers_table(warehouse)
    existing = table.read()
    max_key = get_max_surrogate_key(existing, DIM_CUSTOMER)
    referenced_ids, existing_ids = (
        df.select("customer_id").distinct() for df in (sales, existing)
    )
    missing_ids = referenced_ids.join(existing_ids, "customer_id", "anti")
    new_members = add_row_number(
        missing_ids, ["customer_id"], "customer_sk", after=max_key
    )

    entries = new_members.withColumn("is_placeholder", lit(True))
    if registry.exists():
        entries = entries.unionByName(
            _read_inferred_members(warehouse).select(*entries.columns)
        )
    registry.replace(entries)
    null_attributes = dict.fromkeys(DIM_CUSTOMER.attributes, lit(None))
    table.append(
        new_members.withColumns({**null_attributes, **open_validity_columns(lit(None))})
    )


def backfill_inferred_members(warehouse: Warehouse, customers: DataFrame) -> None:
    """Backfill the placeholders found in a cleaned customer extract, in place and without creating new versions."""
    table = warehouse.dimension(DIM_CUSTOMER)
    registry = _inferred_customers_table(warehouse)
    details = struct(
        *DIM_CUSTOMER.attributes, col(DIM_CUSTOMER.starts_on).alias("effective_date")
    )
    matched = materialize(
        _read_inferred_members(warehouse)
        .filter("is_placeholder")
        .join(customers.select("customer_id", details.alias("details")), "customer_id")
        .select("customer_sk", "details")
    )
    is_matched = isnotnull("details")
    backfill_values = {
        name: col("details")[name]
        for name in (*DIM_CUSTOMER.attributes, "effective_date")
    }
    for target, assignments in (
        (table, backfill_values),
        (registry, {"is_placeholder": lit(False)}),
    ):
        existing = target.read()
        updated = update_where(
            existing.join(matched, "customer_sk", "left"), is_matched, assignments
        )
        target.replace(updated.select(*existing.columns))


def inferred_customers(warehouse: Warehouse) -> DataFrame:
    """Return the customers inferred from sales, with their placeholder flag and fact row count."""
    fact_counts = warehouse.fact.read().groupBy("customer_sk").count()
    return (
        _read_inferred_members(warehouse)
        .join(fact_counts, "customer_sk", "left")
        .withColumn("fact_rows", zeroifnull("count"))
        .drop("expiry_date", "is_current", "count")
    )


def _inferred_customers_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "inferred_customers")


def _read_inferred_members(warehouse: Warehouse) -> DataFrame:
    """Read the dimension rows listed in the registry, excluding entries orphaned by a failed run or a rebuild."""
    dimension = warehouse.dimension(DIM_CUSTOMER).read()
    return dimension.join(
        _inferred_customers_table(warehouse).read(), ["customer_sk", "customer_id"]
    )
