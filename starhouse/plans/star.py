"""Reporting interface to the star schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnotnull

from starhouse.functions.money import exact_amount
from starhouse.model import DIMENSIONS, SALES, Dimension
from starhouse.operators.sizing import estimated_bytes, estimate_task_count
from starhouse.operators.skew import Probe, is_small, lookup
from starhouse.plans.gold import DimensionReader
from starhouse.plans.silver import clean_input
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.inputs import Inputs
from starhouse.sources.scratch import materialize

SUMMARY_VIEW = "v_sales_summary"


def create_summary_view(warehouse: Warehouse) -> str:
    """Create or replace the denormalized view with one row per sale, and return its SQL name.

    Each sale joins to the customer version referenced by the fact, even if that version has expired.
    """
    select_exprs = [
        f"{d.role}.{column} AS {name}"
        for d in DIMENSIONS
        for name, column in d.shown.items()
    ]
    sampler = Probe(
        warehouse.fact.read(), columns=[dimension.surrogate for dimension in DIMENSIONS]
    )
    join_order = _order_dimension_joins(
        {dimension: warehouse.dimension(dimension).read() for dimension in DIMENSIONS}
    )
    joins = [
        _build_join_clause(warehouse, dimension, sampler) for dimension in join_order
    ]
    view_name = warehouse.sql_name("gold", SUMMARY_VIEW)
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS"
        f" SELECT sale_id, sale_date, {', '.join(select_exprs)}, quantity, unit_price, sales_amount"
        f" FROM {warehouse.fact.catalog_name} fact {' '.join(joins)}"
    )
    return view_name


def _order_dimension_joins(dim_dfs: Mapping[Dimension, DataFrame]) -> list[Dimension]:
    """Order shuffle joins by ascending size, then broadcast joins, as joined columns add to every later shuffle."""
    return sorted(
        dim_dfs,
        key=lambda dimension: (
            is_small(dim_dfs[dimension]),
            estimated_bytes(dim_dfs[dimension]),
        ),
    )


def _build_join_clause(
    warehouse: Warehouse, dimension: Dimension, sampler: Probe
) -> str:
    """Build a dimension's join clause, salted if the fact has hot keys and the dimension is too large to broadcast.

    The view remains correct when the data changes; recreating it only refreshes the hot keys.
    """
    table = warehouse.dimension(dimension)
    alias = dimension.role
    join_condition = f"fact.{dimension.surrogate} = {alias}.{dimension.surrogate}"
    hot_keys = (
        None if is_small(table.read()) else sampler.hot_keys([dimension.surrogate])
    )
    if not hot_keys:
        return f"LEFT JOIN {table.catalog_name} {alias} ON {join_condition}"
    return (
        f"LEFT JOIN (SELECT *, explode(sequence(0, {hot_keys.splits_sql()} - 1)) AS salt FROM {table.catalog_name}) {alias}"
        f" ON {join_condition} AND pmod(hash(fact.sale_id), {hot_keys.splits_sql('fact.')}) = {alias}.salt"
    )


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. Produces the summary view's rows, joining only the required dimensions.

    Spark cannot eliminate a view's unused left joins, because it does not know that surrogate keys
    are unique. Most reports need only one of the three dimensions.
    """

    fact: DataFrame
    read_dimension: DimensionReader
    key_totals: DataFrame | None = None

    @classmethod
    def stored(
        cls, warehouse: Warehouse, period: tuple[date, date] | None = None
    ) -> "Star":
        """Read a warehouse's gold tables, optionally filtering sales to an inclusive date range."""
        fact_df = warehouse.sales_between(*period) if period else warehouse.fact.read()
        return cls(fact_df, lambda dimension: warehouse.dimension(dimension).read())

    @classmethod
    def from_inputs(cls, inputs: Inputs) -> "Star":
        """Build the star schema directly from the inputs, without writing tables or generating surrogate keys.

        Reports never expose surrogate keys, so natural keys are used in their place.
        """

        def read_dimension(dimension: Dimension) -> DataFrame:
            return clean_input(inputs, dimension.entity).withColumn(
                dimension.surrogate, col(dimension.key)
            )

        renames = {dimension.key: dimension.surrogate for dimension in DIMENSIONS}
        return cls(
            clean_input(inputs, SALES).withColumnsRenamed(renames), read_dimension
        )

    def sales(self, *columns: str) -> DataFrame:
        """Return each sale's date, measures, exact ``amount`` and the requested summary or fact columns."""
        dimensions = _get_required_dimensions(columns)
        df = self.fact
        sampler = Probe(
            self.fact, "sale_id", [dimension.surrogate for dimension in dimensions]
        )
        dim_dfs = {
            dimension: self._labels(dimension, columns) for dimension in dimensions
        }
        for dimension in _order_dimension_joins(dim_dfs):
            df = lookup(
                df,
                dim_dfs[dimension],
                dimension.surrogate,
                probe=sampler,
                tasks=estimate_task_count(self.fact),
            )
        return df.select(
            "sale_date",
            *columns,
            "quantity",
            "sales_amount",
            exact_amount().alias("amount"),
        )

    def totals(self, *columns: str) -> DataFrame:
        """Aggregate ``transactions``, ``units_sold``, exact ``amount`` and ``amount_count`` by one dimension's columns.

        The fact is pre-aggregated by join key, which removes skew and reduces the rows to join.
        """
        (dimension,) = _get_required_dimensions(columns)
        key, measures = dimension.surrogate, _measures()
        if self.key_totals is None:
            key_totals_df = self.fact.groupBy(key).agg(
                *[measure.alias(name) for name, measure in measures.items()]
            )
        else:
            key_totals_df = self.key_totals.filter(col(f"by_{key}")).select(
                key, *measures
            )
        return (
            key_totals_df.join(self._labels(dimension, columns), key, "left")
            .groupBy(*columns)
            .agg(*[F.sum(name).alias(name) for name in measures])
        )

    def presummed(self) -> "Star":
        """Return a copy with per-key totals materialized in one fact scan, for reuse by :meth:`totals`."""
        keys = [dimension.surrogate for dimension in DIMENSIONS]
        key_totals_df = self.fact.groupingSets([[key] for key in keys], *keys).agg(
            *[(grouping(key) == 0).alias(f"by_{key}") for key in keys],
            *[measure.alias(name) for name, measure in _measures().items()],
        )
        return replace(self, key_totals=materialize(key_totals_df))

    def dated_sales(self, id_col: str, *columns: str) -> DataFrame:
        """Return the :meth:`sales` rows that have a date and whose ``id_col`` matches a dimension member."""
        return self.sales(id_col, *columns).filter(
            isnotnull(id_col) & isnotnull("sale_date")
        )

    def daily(self, id_col: str) -> DataFrame:
        """Aggregate ``transactions``, ``units_sold`` and exact ``amount`` by matched member and sale date.

        Each member has at most one row per calendar day regardless of sales volume, so windows
        partitioned by member are safe from skew.
        """
        grouped = self.dated_sales(id_col).groupBy(id_col, "sale_date")
        return grouped.agg(
            count("*").alias("transactions"),
            F.sum("quantity").alias("units_sold"),
            F.sum("amount").alias("amount"),
        )

    def _labels(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        select_exprs = [
            col(column).alias(name)
            for name, column in dimension.shown.items()
            if name in columns
        ]
        return self.read_dimension(dimension).select(dimension.surrogate, *select_exprs)


def _measures() -> dict[str, Column]:
    return {
        "transactions": count("*"),
        "units_sold": F.sum("quantity"),
        "amount": F.sum(exact_amount()),
        "amount_count": count("sales_amount"),
    }


def _get_required_dimensions(columns: Sequence[str]) -> list[Dimension]:
    return [
        dimension
        for dimension in DIMENSIONS
        if any(name in dimension.shown for name in columns)
    ]
