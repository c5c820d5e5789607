"""Entry point for a full warehouse load."""

from datetime import date

from pyspark.sql import DataFrame

from starhouse.history.changes import record_moves
from starhouse.model import ENTITIES
from starhouse.operators.frames import run_concurrently
from starhouse.plans.bronze import SourceReader, load_bronze
from starhouse.plans.gold import load_gold
from starhouse.plans.silver import load_silver
from starhouse.plans.star import Star, create_summary_view
from starhouse.plans.warehouse import Warehouse, store
from starhouse.quality.profiling import require_readable
from starhouse.reports.kpis import HEADLINE_KPIS
from starhouse.sources.scratch import scratch_scope


def run_warehouse(
    warehouse: Warehouse,
    read_source: SourceReader,
    run_date: date,
    address_changes: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load bronze, silver and gold, apply customer address changes, and write the KPIs.

    Each layer is built from the persisted previous layer and every table is fully overwritten, so the
    load is safe to rerun after a failure at any point. Address changes are applied after the fact table
    is loaded, so sales stay linked to the address at the time of sale. With ``strict``, an unparseable
    date or number fails the run before anything is written. Return the final row count of each table.
    """
    if strict:
        for entity in ENTITIES:
            require_readable(read_source(entity.source), entity, entity.source)
    with scratch_scope():
        load_bronze(warehouse, read_source)
        load_silver(warehouse)
        load_gold(
            warehouse, lambda entity: warehouse.table("silver", entity.name).read()
        )
        if address_changes is not None:
            record_moves(warehouse, address_changes, run_date)
        publish_reports(warehouse)
    return warehouse.row_counts()


def publish_reports(warehouse: Warehouse) -> None:
    """Write the four headline KPIs in full to gold ``kpi_NAME`` tables and refresh the catalog's summary view."""
    if warehouse.schema_prefix is not None:
        create_summary_view(warehouse)
    star = Star.stored(warehouse).presummed()

    def publish_kpi(name: str) -> None:
        store(warehouse.table("gold", f"kpi_{name}"), HEADLINE_KPIS[name](star))

    run_concurrently(warehouse.spark, publish_kpi, list(HEADLINE_KPIS))
