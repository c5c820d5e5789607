"""Streaming ingestion of CSV files from the landing zone into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starhouse.files.landing import parse_valid_records, validate_lines, rejected_lines
from starhouse.model import Entity
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.lines import number_lines, stream_lines
from starhouse.sources.tables import Table
from starhouse.streaming.batches import build_idempotent_writer


def landed_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.table("bronze", f"landed_{entity.name}")


def rejects_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.table("bronze", f"rejected_{entity.name}")


def load_landing_folder(
    warehouse: Warehouse,
    landing_folder: str,
    entity: Entity,
    files_per_batch: int = 10_000,
) -> DataStreamWriter:
    """Stream the entity's subfolder, appending each file's records exactly once and quarantining rejected lines."""
    landed = landed_table(warehouse, entity)
    rejects = rejects_table(warehouse, entity)
    landed.create_if_missing(
        {"file_name": "string", "line_no": "bigint", **entity.types}
    )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        validated_df = validate_lines(number_lines(batch_df, landing_folder), entity)
        if rejects.last_batch() != batch_key:
            rejects.append(rejected_lines(validated_df), batch_key)
        landed.append(parse_valid_records(validated_df, entity), batch_key)

    return build_idempotent_writer(
        stream_lines(
            warehouse.spark, f"{landing_folder}/{entity.name}", files_per_batch
        ),
        landed,
        process_batch,
    )
