"""Streaming jobs that maintain silver sales, daily KPIs and the gold fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from starhouse.incremental.facts import compute_fact_changes, get_latest_updates
from starhouse.incremental.totals import AggregateTable
from starhouse.model import SALES
from starhouse.operators.merge import (
    SIGN,
    filter_to_key_range,
    get_matching_rows,
    compute_net_changes,
    apply_changes_by_file,
)
from starhouse.operators.skew import Probe, lookup
from starhouse.plans.silver import cast_and_drop_missing_ids, with_amount
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.scratch import materialize
from starhouse.sources.tables import Table
from starhouse.streaming.batches import build_idempotent_writer, init_journal

_LIVE_SALES_TYPES = {
    **SALES.types,
    "sales_amount": "double",
    "deliveries": "bigint",
    "first_received_at": "timestamp_ntz",
}


def live_sales(warehouse: Warehouse) -> Table:
    """Return the streaming silver sales table, which includes each sale's delivery count and first arrival time."""
    return warehouse.table("silver", "live_sales", by_sale_month=True)


def daily_kpis(warehouse: Warehouse) -> AggregateTable:
    """Return the table that aggregates :func:`live_sales` by day, store state and category."""
    group_cols = ("sale_date", "store_state", "category")
    return AggregateTable(
        warehouse.table("gold", "daily_kpis"), live_sales(warehouse), group_cols
    )


def maintain_silver_sales(
    warehouse: Warehouse, raw_sales_df: DataFrame
) -> DataStreamWriter:
    """Upsert raw sales into :func:`live_sales`, using the same deduplication rule as a batch load."""
    table = live_sales(warehouse)
    table.create_if_missing(_LIVE_SALES_TYPES)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        apply_changes_by_file(
            table, _compute_silver_changes(table, batch_df), "sale_id", batch_key
        )

    return build_idempotent_writer(raw_sales_df, table, process_batch)


def maintain_daily_kpis(
    warehouse: Warehouse,
    raw_sales_df: DataFrame,
    products_df: DataFrame,
    stores_df: DataFrame,
) -> DataStreamWriter:
    """Maintain both silver sales and :func:`daily_kpis`. Run this instead of :func:`maintain_silver_sales`.

    A resent sale must not be double-counted, and a corrected one must be retracted from its previous group. The
    aggregates are therefore updated from silver table changes, not raw sales. Products and stores must be static.
    """
    categories_df = materialize(products_df.select("product_id", "category"))
    states_df = materialize(
        stores_df.select("store_id", col("state").alias("store_state"))
    )

    def enrich_sales(sales_df: DataFrame) -> DataFrame:
        return lookup(
            lookup(sales_df, categories_df, "product_id"),
            states_df,
            "store_id",
            probe=Probe(sales_df),
        )

    kpi_table = replace(daily_kpis(warehouse), describe=enrich_sales)
    kpi_table.sales.create_if_missing(_LIVE_SALES_TYPES)
    kpi_table.catch_up()

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        kpi_table.apply(_compute_silver_changes(kpi_table.sales, batch_df), batch_key)

    return build_idempotent_writer(raw_sales_df, kpi_table.sales, process_batch)


def maintain_fact(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Merge the sales change feed into the fact table, handling out-of-order updates.

    A journal records the sequence number of every applied update. Its entries also act as tombstones for
    voided sales deleted from the fact table, so that a stale update cannot reinsert them.
    """
    journal = warehouse.table("gold", "applied_sales_updates")
    init_journal(journal, {"sale_id": "bigint", "update_id": "bigint"}, warehouse.fact)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        updates_df = get_latest_updates(batch_df)
        applied_df = filter_to_key_range(journal.read(), updates_df, "sale_id")
        is_stale = (applied_df.sale_id == updates_df.sale_id) & (
            applied_df.update_id > updates_df.update_id
        )
        updates_df = materialize(updates_df.join(applied_df, is_stale, "anti"))
        if journal.last_batch() != batch_key:
            journal.append(updates_df.select("sale_id", "update_id"), batch_key)
        apply_changes_by_file(
            warehouse.fact,
            compute_fact_changes(warehouse, updates_df),
            "sale_id",
            batch_key,
        )

    return build_idempotent_writer(feed, warehouse.fact, process_batch)


def _compute_silver_changes(table: Table, raw_sales_df: DataFrame) -> DataFrame:
    """Return the signed changes needed to upsert a batch of raw sales into the table."""
    audit_cols = lit(1).alias("deliveries"), col("received_at").alias(
        "first_received_at"
    )
    incoming_df = materialize(
        _deduplicate_sales(cast_and_drop_missing_ids(raw_sales_df, SALES, *audit_cols))
    )
    existing_df = materialize(get_matching_rows(table.read(), incoming_df, "sale_id"))
    if existing_df.isEmpty():
        return incoming_df.withColumn(SIGN, lit(1))
    return compute_net_changes(
        existing_df, _deduplicate_sales(existing_df.unionByName(incoming_df))
    )


def _deduplicate_sales(df: DataFrame) -> DataFrame:
    """Apply the silver layer's deduplication rule as an aggregation, so deliveries are counted in the same pass."""
    nulls_last_keys = [
        expr for name in SALES.attributes for expr in (isnull(name), col(name))
    ]
    deduplicated_df = df.groupBy("sale_id").agg(
        F.min(struct(*nulls_last_keys)).alias("kept"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return with_amount(deduplicated_df.select("*", "kept.*")).select(*_LIVE_SALES_TYPES)
