"""Entry point for the daily incremental load of all three change feeds."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from starhouse.history.changes import record_moves
from starhouse.incremental.dimensions import upsert_products
from starhouse.incremental.facts import compute_fact_changes, get_latest_updates
from starhouse.operators.merge import apply_changes_by_file
from starhouse.plans.full_run import publish_reports
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def run_increment(
    warehouse: Warehouse,
    product_updates: DataFrame,
    moves: DataFrame,
    sales_updates: DataFrame,
    run_date: date,
) -> DataFrame:
    """Apply the product, customer and sales feeds, publish the KPIs, and return the gold layer's row counts.

    Dimensions are updated first to preserve referential integrity. Every step is idempotent, so a failed
    run can be retried safely. A corrected sale keeps the version of its customer that it was originally
    loaded with.
    """
    with scratch_scope():
        upsert_products(warehouse, product_updates)
        record_moves(warehouse, moves, run_date)
        apply_changes_by_file(
            warehouse.fact,
            compute_fact_changes(
                warehouse, get_latest_updates(sales_updates), keep_versions=True
            ),
            "sale_id",
        )
        publish_reports(warehouse)
    counts = warehouse.row_counts("gold")
    log.info("Gold holds %s", dict(counts.drop("layer").collect()))
    return counts
