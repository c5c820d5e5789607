"""Sales reconciliation: every source row is either loaded into the fact table or rejected with a reason."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from starhouse.functions.columns import empty_as_null, month_start
from starhouse.functions.money import exact_amount, to_money
from starhouse.model import DIMENSIONS, SALES
from starhouse.operators.dedup import find_duplicate_keys
from starhouse.operators.frames import union_all
from starhouse.operators.ordering import min_after, add_running_aggregates
from starhouse.operators.skew import lookup
from starhouse.plans.silver import has_id, deduplicate, cast_to_schema
from starhouse.quality.errors import DataQualityError
from starhouse.sources.scratch import materialize


def find_dropped_sales(raw_df: DataFrame) -> DataFrame:
    """Return the typed rows dropped by the silver load, with a ``reason`` and the raw record in ``delivered``.

    The reason is ``missing_<column>`` for the first missing ID, ``repeat`` for an exact duplicate of the
    retained row, or ``conflict`` for a duplicate key with different values. Most sales are unique and
    complete; a count on the IDs alone filters those out, so only the few remaining rows are ranked.
    """
    missing_id_reason = coalesce(
        *[when(~has_id(SALES, name), f"missing_{name}") for name in SALES.ids]
    )
    df = cast_to_schema(
        raw_df, SALES, struct(*raw_df.columns).alias("delivered")
    ).withColumn("lacking", missing_id_reason)
    candidates_df = materialize(
        lookup(df, find_duplicate_keys(df, "sale_id"), "sale_id")
        .filter(isnotnull("lacking") | isnotnull("count"))
        .withColumn("row_id", monotonically_increasing_id())
    )
    attributes = struct(*SALES.attributes)
    deduped_df = deduplicate(candidates_df.filter(isnull("lacking")), SALES).select(
        "sale_id", col("row_id").alias("kept_id"), attributes.alias("kept_values")
    )
    reason = coalesce(
        "lacking",
        when(attributes == col("kept_values"), "repeat").otherwise("conflict"),
    )
    return (
        lookup(candidates_df, deduped_df, "sale_id")
        .filter(~col("row_id").eqNullSafe(col("kept_id")))
        .select(*SALES.columns, reason.alias("reason"), "delivered")
        .withColumns(
            {dimension.key: empty_as_null(dimension.key) for dimension in DIMENSIONS}
        )
    )


def find_sale_id_gaps(raw_df: DataFrame) -> DataFrame:
    """Return the ranges of missing sale IDs between the lowest and highest ID in the source.

    Uses gaps-and-islands within blocks of 65,536 IDs, so only the islands need a global ordering.
    """
    ids_df = (
        raw_df.filter(isnotnull("sale_id"))
        .select(shiftright("sale_id", 16).alias("block"), "sale_id")
        .distinct()
    )
    island_id = pmod("sale_id", 2**16) - row_number().over(
        Window.partitionBy("block").orderBy("sale_id")
    )
    islands_df = materialize(
        ids_df.withColumn("run", island_id)
        .groupBy("block", "run")
        .agg(
            F.min("sale_id").alias("first"),
            F.max("sale_id").alias("last"),
            lit(0).alias("series"),
        )
    )
    gap_size = try_subtract(col("next") - 1, col("last"))
    return (
        add_running_aggregates(
            islands_df, "series", ["first"], next=min_after(col("first"))
        )
        .filter(col("next") - 1 > col("last"))
        .select(col("last") + 1, col("next") - 1, gap_size)
        .toDF("first_missing", "last_missing", "missing_ids")
    )


def reconcile(bronze_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return monthly row counts and amounts for bronze, the dropped rows and the fact table.

    Raises :class:`DataQualityError` if dropped plus fact totals differ from bronze in any month.
    """
    drop_reason = when(col("reason").startswith("missing_"), "missing_id").otherwise(
        "duplicate"
    )
    datasets = [
        (cast_to_schema(bronze_df, SALES), lit("bronze")),
        (find_dropped_sales(bronze_df), drop_reason),
        (fact_df, lit("fact")),
    ]
    combined_df = union_all(
        df.select(
            month_start("sale_date").alias("sale_month"),
            label.alias("part"),
            exact_amount().alias("amount"),
        )
        for df, label in datasets
    )

    def sum_amount(*labels: str) -> Column:
        return zeroifnull(F.sum(when(col("part").isin(*labels), col("amount"))))

    counts = {
        f"{name}_rows": count_if(col("part") == name)
        for name in ("bronze", "missing_id", "duplicate", "fact")
    }
    amounts = {
        "bronze_amount": sum_amount("bronze"),
        "dropped_amount": sum_amount("missing_id", "duplicate"),
        "fact_amount": sum_amount("fact"),
    }
    agg_exprs = [expr.alias(name) for name, expr in (counts | amounts).items()]
    monthly_df = materialize(combined_df.groupBy("sale_month").agg(*agg_exprs))
    mismatch = monthly_df.filter(
        "bronze_rows != missing_id_rows + duplicate_rows + fact_rows"
        " OR bronze_amount != dropped_amount + fact_amount"
    ).first()
    if mismatch is not None:
        raise DataQualityError(f"Bronze and gold do not balance: {mismatch.asDict()}")
    return monthly_df.withColumns({name: to_money(name) for name in amounts})
