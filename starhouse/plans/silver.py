"""The silver layer: trimmed, typed tables deduplicated by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    monotonically_increasing_id,
)

from starhouse.functions.columns import all_of, is_filled
from starhouse.functions.parsing import TEXT
from starhouse.model import ENTITIES, PRODUCTS, SALES, Entity
from starhouse.operators.dedup import first_per_key, merge_duplicates
from starhouse.operators.frames import run_concurrently
from starhouse.operators.sizing import estimate_task_count
from starhouse.plans.warehouse import Warehouse, store
from starhouse.sources.inputs import Inputs


def cast_to_schema(
    raw_df: DataFrame, entity: Entity, *extra_cols: Column | str, trim: bool = True
) -> DataFrame:
    """Cast the entity's columns to their declared types and append ``extra_cols`` unchanged.

    Text is trimmed unless ``trim`` is false, and unparseable values become null. Non-string
    columns are only cast, so the operation is idempotent.
    """
    source_types = dict(raw_df.dtypes)

    def cast_column(name: str) -> Column:
        column_type = entity.columns[name]
        if source_types[name] != "string":
            return col(name).cast(column_type.data_type)
        return (
            F.trim(name)
            if column_type is TEXT and trim
            else column_type.parse(col(name))
        )

    return raw_df.select(
        *[cast_column(name).alias(name) for name in entity.columns], *extra_cols
    )


def has_id(entity: Entity, name: str) -> Column:
    """Return a predicate that checks a typed ID column is neither null nor an empty string."""
    return is_filled(name) if entity.columns[name] is TEXT else isnotnull(name)


def cast_and_drop_missing_ids(
    raw_df: DataFrame, entity: Entity, *extra_cols: Column | str
) -> DataFrame:
    """Apply :func:`cast_to_schema` and drop rows missing any of the entity's IDs."""
    return cast_to_schema(raw_df, entity, *extra_cols).filter(
        all_of(has_id(entity, name) for name in entity.ids)
    )


def deduplicate(df: DataFrame, entity: Entity) -> DataFrame:
    """Keep the first typed row per key, ordered by the remaining columns with nulls last.

    The ordering depends only on values, so the result is the same for any input order or batching.
    """
    return first_per_key(
        df, [entity.key], [asc_nulls_last(name) for name in entity.attributes]
    )


def with_amount(sales_df: DataFrame) -> DataFrame:
    """Add ``sales_amount`` as quantity times unit price, without rounding."""
    return sales_df.withColumn("sales_amount", col("quantity") * col("unit_price"))


def clean(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Build an entity's silver table: cast to its schema, drop rows with missing IDs and deduplicate by key."""
    df = cast_and_drop_missing_ids(raw_df, entity)
    if entity is SALES and estimate_task_count(df) > 1:
        df = merge_duplicates(
            df, entity.key, lambda duplicates_df: deduplicate(duplicates_df, entity)
        )
    else:
        df = deduplicate(df, entity)
    return with_amount(df) if entity is SALES else df


def clean_in_legacy_order(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Like :func:`clean`, but deduplicate on the raw key before trimming.

    Keys that differ only in padding become duplicates after trimming, and an all-space key is kept
    as an empty string. Use this only to reproduce legacy loads.
    """
    df = cast_to_schema(
        deduplicate(raw_df.filter(isnotnull(entity.key)), entity), entity
    ).dropna(subset=entity.ids)
    return with_amount(df) if entity is SALES else df


def first_list_prices(raw_products_df: DataFrame) -> DataFrame:
    """Return the ``list_price`` from each product's first row, with no fallback to later rows.

    Rows are ordered by ``row_no``, or by read order if that column is absent.
    """
    position = (
        col("row_no")
        if "row_no" in raw_products_df.columns
        else monotonically_increasing_id()
    )
    first_df = first_per_key(
        cast_and_drop_missing_ids(
            raw_products_df, PRODUCTS, position.alias("position")
        ),
        [PRODUCTS.key],
        ["position"],
    )
    return first_df.select(PRODUCTS.key, col("price").alias("list_price"))


def clean_input(inputs: Inputs, entity: Entity) -> DataFrame:
    """Build the entity's silver table directly from its input table."""
    return clean(inputs.read(entity.source), entity)


def load_silver_table(
    warehouse: Warehouse, raw_df: DataFrame, entity: Entity
) -> DataFrame:
    """Overwrite the entity's silver table and return the stored data."""
    return store(warehouse.table("silver", entity.name), clean(raw_df, entity))


def load_silver(warehouse: Warehouse) -> None:
    """Rebuild the four silver tables from the stored bronze tables."""

    def load_entity(entity: Entity) -> None:
        load_silver_table(
            warehouse, warehouse.table("bronze", entity.name).read(), entity
        )

    run_concurrently(warehouse.spark, load_entity, ENTITIES)
