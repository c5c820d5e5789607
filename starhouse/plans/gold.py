"""The gold layer: three dimensions with dense surrogate keys, and the sales fact table that references them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starhouse.model import (
    DIMENSIONS,
    FACT_TYPES,
    OPEN_END_DATE,
    SALES,
    Dimension,
    Entity,
)
from starhouse.operators.frames import run_concurrently
from starhouse.operators.ordering import add_row_number
from starhouse.operators.sizing import estimated_bytes, estimate_task_count
from starhouse.operators.skew import Probe, expand, is_small, lookup, split_lookup
from starhouse.plans.silver import with_amount
from starhouse.plans.warehouse import Warehouse, store

SilverReader = Callable[[Entity], DataFrame]
DimensionReader = Callable[[Dimension], DataFrame]


def open_validity_columns(effective_date: Column) -> dict[str, Column]:
    """Return the SCD Type 2 validity columns for a current version starting on ``effective_date``."""
    return {
        "effective_date": effective_date,
        "expiry_date": lit(OPEN_END_DATE),
        "is_current": lit(True),
    }


def get_max_surrogate_key(members: DataFrame, dimension: Dimension) -> int:
    """Return the maximum surrogate key, including expired versions, or 0 for an empty dimension."""
    max_key = members.agg(F.max(dimension.surrogate)).first()[0]
    return 0 if max_key is None else max_key


def build_dimension(
    members: DataFrame, dimension: Dimension, order_by: str | None = None
) -> DataFrame:
    """Build a dimension with surrogate keys 1..N, assigned by ``order_by`` (default: the natural key)."""
    dimension_df = add_row_number(
        members, [order_by or dimension.key], dimension.surrogate
    )
    if dimension.tracked:
        dimension_df = dimension_df.withColumns(
            open_validity_columns(col(dimension.starts_on))
        )
    return dimension_df.select(*dimension.columns)


def build_fact(
    sales: DataFrame, read_dimension: DimensionReader, has_duplicate_ids: bool = False
) -> DataFrame:
    """Replace the natural keys in ``sales`` with surrogate keys. Unmatched sales are kept with a null key.

    Each sale joins to the customer's current version regardless of its date, because many sales predate
    the signup and would otherwise be unmatched. Set ``has_duplicate_ids`` if sale IDs or dimension
    natural keys are not unique; a sale then produces one row per combination of matches.
    """
    fact = sales
    default_join = expand if has_duplicate_ids else lookup
    sampler = Probe(
        sales,
        None if has_duplicate_ids else "sale_id",
        [dimension.key for dimension in DIMENSIONS],
    )
    key_maps = {
        dimension: _current_keys(read_dimension(dimension), dimension)
        for dimension in DIMENSIONS
    }
    # Run broadcast joins first, because a surrogate key is cheaper to shuffle than the natural key it replaces.
    dims_by_size = sorted(
        DIMENSIONS, key=lambda dimension: estimated_bytes(key_maps[dimension])
    )
    large_dims = [
        dimension for dimension in dims_by_size if not is_small(key_maps[dimension])
    ]
    # The final shuffle must include all sales to produce evenly sized partitions.
    split_dim = large_dims[0] if len(large_dims) > 1 and not has_duplicate_ids else None
    for dimension in dims_by_size:
        join_func = split_lookup if dimension is split_dim else default_join
        fact = join_func(
            fact,
            key_maps[dimension],
            dimension.key,
            probe=sampler,
            tasks=estimate_task_count(sales),
        )
    return with_amount(fact).select(*FACT_TYPES)


def resolve_surrogate_keys(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Convert sales to fact rows using the surrogate keys of the warehouse's persisted dimensions."""
    return build_fact(sales, lambda dimension: warehouse.dimension(dimension).read())


def load_dimension(
    warehouse: Warehouse, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Rebuild a dimension, discarding its history and reassigning surrogate keys. Return the persisted table."""
    return store(warehouse.dimension(dimension), build_dimension(members, dimension))


def load_dimensions(warehouse: Warehouse, read_silver: SilverReader) -> None:
    """Rebuild the three dimensions. Any existing fact table must then be rebuilt too."""

    def load(dimension: Dimension) -> None:
        load_dimension(warehouse, read_silver(dimension.entity), dimension)

    run_concurrently(warehouse.spark, load, DIMENSIONS)


def load_fact(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Rebuild the fact table against the persisted dimensions and return the persisted table.

    If a dimension is too large to broadcast, its shuffle join leaves the sales evenly partitioned. Each task then
    writes its own file per month, which avoids another full shuffle of the fact table.
    """
    key_maps = (
        _current_keys(warehouse.dimension(dimension).read(), dimension)
        for dimension in DIMENSIONS
    )
    return store(
        warehouse.fact,
        resolve_surrogate_keys(warehouse, sales),
        gather=all(map(is_small, key_maps)),
    )


def load_gold(warehouse: Warehouse, read_silver: SilverReader) -> DataFrame:
    """Rebuild the dimensions, then rebuild and return the fact table."""
    load_dimensions(warehouse, read_silver)
    return load_fact(warehouse, read_silver(SALES))


def _current_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    current = members.filter("is_current") if dimension.tracked else members
    return current.select(dimension.key, dimension.surrogate)
