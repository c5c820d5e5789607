"""Storage layout and catalog registration for warehouse tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from starhouse.functions.columns import date_literal, month_label
from starhouse.model import ENTITIES, FACT, GOLD_TYPES, Dimension
from starhouse.operators.frames import union_all
from starhouse.sources.folders import Folder
from starhouse.sources.scratch import create_scratch_folder
from starhouse.sources.tables import Partitioning, Table, Transform

log = logging.getLogger(__name__)

CORE_TABLES = {
    "bronze": [entity.name for entity in ENTITIES],
    "silver": [entity.name for entity in ENTITIES],
    "gold": list(GOLD_TYPES),
}


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``location/LAYER/NAME``. :meth:`open` registers them in the catalog as ``LAYER.NAME``."""

    spark: SparkSession
    location: str
    schema_prefix: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, schema_prefix: str = ""
    ) -> "Warehouse":
        """Create the three layer schemas if needed and register existing tables in the catalog.

        ``schema_prefix`` is prepended to the schema names to avoid collisions between warehouses.
        """
        folder = Folder(spark, location)
        warehouse = cls(spark, folder.url(), schema_prefix)
        for layer in CORE_TABLES:
            _create_schema(
                spark, schema_prefix + layer, f"{warehouse.location}/{layer}"
            )
            for name in folder.subfolders(layer):
                table = warehouse.table(layer, name)
                if table.exists():
                    table.register()
        return warehouse

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    @classmethod
    @contextmanager
    def temporary_in_catalog(cls, spark: SparkSession) -> Iterator["Warehouse"]:
        """Yield a :meth:`temporary` warehouse whose catalog schemas are dropped on exit. DataFrames remain readable."""
        prefix = f"trial_{uuid4().hex[:8]}_"
        # Dropping a schema deletes its directory, so keep schema locations separate from table data.
        schemas_dir = create_scratch_folder(spark, "schemas")
        try:
            for layer in CORE_TABLES:
                _create_schema(spark, prefix + layer, f"{schemas_dir}/{layer}")
            yield cls(spark, create_scratch_folder(spark, "warehouse"), prefix)
        finally:
            for layer in CORE_TABLES:
                spark.sql(f"DROP SCHEMA IF EXISTS {prefix}{layer} CASCADE")

    def sql_name(self, layer: str, name: str) -> str | None:
        return (
            None
            if self.schema_prefix is None
            else f"{self.schema_prefix}{layer}.{name}"
        )

    def table(self, layer: str, name: str, by_sale_month: bool = False) -> Table:
        partitioning = (
            Partitioning("sale_month", month_label("sale_date"))
            if by_sale_month
            else None
        )
        return Table(
            self.spark,
            f"{self.location}/{layer}/{name}",
            partitioning,
            self.sql_name(layer, name),
        )

    def dimension(self, dimension: Dimension) -> Table:
        return self.table("gold", dimension.name)

    @property
    def fact(self) -> Table:
        """The sales fact table, partitioned by month so that corrections rewrite only the affected partitions."""
        return self.table("gold", FACT, by_sale_month=True)

    def sales_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return fact rows in an inclusive date range. Other months' partitions are pruned before file listing."""
        start_month, end_month = (
            12 * day.year + day.month - 1 for day in (start_date, end_date)
        )
        months = {
            f"{month // 12:04d}-{month % 12 + 1:02d}"
            for month in range(start_month, end_month + 1)
        }
        return self.fact.read(months).filter(
            col("sale_date").between(*map(date_literal, (start_date, end_date)))
        )

    def row_counts(self, *layers: str) -> DataFrame:
        """Return the row count of each core table in the given layers (all three by default)."""
        return union_all(
            self.table(layer, name)
            .read()
            .agg(
                lit(layer).alias("layer"),
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
            )
            for layer in layers or CORE_TABLES
            for name in CORE_TABLES[layer]
        )


def store(table: Table, df: DataFrame, gather: bool = True) -> DataFrame:
    """Rebuild the table from ``df``, log the row count and return the stored data."""
    with counting(table.catalog_name or table.path) as observe_count:
        table.rebuild(df, observe_count, gather)
    return table.read()


@contextmanager
def counting(destination: str) -> Iterator[Transform]:
    """Log the number of rows written within the context, without an extra scan.

    Apply the yielded transform just before the write: Spark loses metrics observed upstream of an empty shuffle.
    """
    observation = Observation()
    yield lambda df: df.observe(observation, count("*").alias("rows"))
    log.info("%s holds %d rows", destination, observation.get["rows"])


def _create_schema(spark: SparkSession, name: str, location: str) -> None:
    escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{escaped_path}'")
