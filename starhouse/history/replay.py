"""Build full SCD Type 2 histories from dated change feeds.

Each feed is first deduplicated to one change per key and day. This caps the rows per key at the number
of days, so the downstream window partitions stay bounded even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from starhouse.history.changes import trimmed_moves
from starhouse.model import DIM_CUSTOMER, OPEN_END_DATE, PRODUCTS
from starhouse.operators.dedup import first_per_key
from starhouse.operators.ordering import add_row_number
from starhouse.plans.gold import get_max_surrogate_key
from starhouse.plans.silver import cast_and_drop_missing_ids
from starhouse.sources.scratch import materialize


def build_scd2_versions(
    records: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Convert each key's dated records into contiguous versions, dropping those with no tracked change.

    Requires an ``effective_date`` column and adds ``version_no``, ``expiry_date`` and ``is_current``.
    """
    window = Window.partitionBy(key).orderBy(*order_by)
    tracked_values = struct(*tracked_columns)
    next_start = lead("effective_date").over(window)
    return (
        records.withColumn(
            "_repeats", lag(tracked_values).over(window).eqNullSafe(tracked_values)
        )
        .filter(~col("_repeats"))
        .drop("_repeats")
        .withColumns(
            {
                "version_no": row_number().over(window).cast("bigint"),
                "expiry_date": coalesce(next_start, lit(OPEN_END_DATE)),
                "is_current": next_start.isNull(),
            }
        )
    )


def get_latest_daily_moves(moves: DataFrame) -> DataFrame:
    """Return the latest move per customer and day. Undated moves cannot be versioned and are dropped."""
    dated_moves = trimmed_moves(moves).filter(isnotnull("moved_on"))
    return first_per_key(dated_moves, ["customer_id", "moved_on"], [desc("move_id")])


def build_address_history(initial_versions: DataFrame, moves: DataFrame) -> DataFrame:
    """Build each customer's history from their initial version and the output of :func:`get_latest_daily_moves`.

    Moves before the initial version's effective date are ignored. A version created by a move takes that
    move's ``customer_sk``, which the caller supplies or leaves null.
    """
    static_columns = ["customer_id", *DIM_CUSTOMER.untracked]
    columns = ["customer_sk", *static_columns, *DIM_CUSTOMER.tracked]
    move_records = (
        moves.join(
            initial_versions.select(*static_columns, "effective_date"), "customer_id"
        )
        .filter(isnull("effective_date") | (col("moved_on") >= col("effective_date")))
        .select(
            *columns,
            col("moved_on").alias("effective_date"),
            lit(True).alias("is_move")
        )
    )
    records = initial_versions.select(
        *columns, "effective_date", lit(False).alias("is_move")
    ).unionByName(move_records)
    history = build_scd2_versions(
        records, "customer_id", ["is_move", "effective_date"], DIM_CUSTOMER.tracked
    )
    return history.select(*DIM_CUSTOMER.columns)


def replay_moves(initial_versions: DataFrame, moves: DataFrame) -> DataFrame:
    """Build the customer dimension with a version per address change, assigning new surrogate keys in date order."""
    unkeyed_moves = get_latest_daily_moves(moves).withColumn(
        "customer_sk", lit(None).cast("bigint")
    )
    history = materialize(build_address_history(initial_versions, unkeyed_moves))
    new_versions = add_row_number(
        history.filter(isnull("customer_sk")),
        ["effective_date", "customer_id"],
        "customer_sk",
        after=get_max_surrogate_key(initial_versions, DIM_CUSTOMER),
    )
    return history.filter(isnotnull("customer_sk")).unionByName(new_versions)


def build_price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build list price versions: the silver price with a null effective date, then each price change in the feed."""
    valid_updates = cast_and_drop_missing_ids(
        updates, PRODUCTS, "changed_on", "update_id"
    ).dropna(subset=["price", "changed_on"])
    changes = first_per_key(
        valid_updates, ["product_id", "changed_on"], [desc("update_id")]
    )
    records = changes.select(
        "product_id", "price", col("changed_on").alias("effective_date")
    ).unionByName(products.select("product_id", "price"), allowMissingColumns=True)
    history = build_scd2_versions(
        records, "product_id", [asc_nulls_first("effective_date")], ["price"]
    )
    return history.select(
        "product_id",
        "version_no",
        "price",
        "effective_date",
        "expiry_date",
        "is_current",
    )
