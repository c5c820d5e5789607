"""File jobs exposed as queries over a directory of input tables. They write to scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.files import landing
from starhouse.model import CUSTOMERS, DIM_CUSTOMER, PRODUCTS, RUN_DATE, SALES, Entity
from starhouse.plans.trial import build_temp_gold_warehouse
from starhouse.plans.warehouse import Warehouse, store
from starhouse.sources.csv import CsvTable
from starhouse.sources.inputs import INPUT_TYPES, Inputs
from starhouse.sources.scratch import create_scratch_folder


def csv_read_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the landed customer files, writing rejected files and lines to a quarantine table."""
    return _read_landed(spark, source_dir, CUSTOMERS)


def csv_read_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the landed sales files, writing rejected files and lines to a quarantine table."""
    return _read_landed(spark, source_dir, landing.LANDED_SALES)


def csv_file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each landed file's header validity and accepted and rejected line counts."""
    return landing.build_manifest(Inputs(spark, source_dir).read("landing_lines"))


def csv_infer_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the column types of each landed file from all of its values."""
    return landing.infer_types(Inputs(spark, source_dir).read("landing_lines"))


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the product master as CSV and read it back. Values are preserved, except empty strings become null."""
    table = CsvTable(
        spark,
        create_scratch_folder(spark, "export"),
        PRODUCTS.name,
        INPUT_TYPES[PRODUCTS.source],
    )
    table.replace(Inputs(spark, source_dir).read(PRODUCTS.source))
    return table.read()


def _read_landed(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    validated_lines = landing.validate_lines(
        Inputs(spark, source_dir).read("landing_lines"), entity
    )
    store(
        Warehouse.temporary(spark).table("bronze", f"rejected_{entity.name}"),
        landing.rejected_lines(validated_lines),
    )
    return landing.parse_valid_records(validated_lines, entity)
