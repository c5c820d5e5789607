"""Point-in-time queries on customer history. They use validity dates and ignore the current flag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    months_between,
    sequence,
    stack,
    struct,
)

from starhouse.functions.columns import date_literal, month_start
from starhouse.functions.money import exact_amount, to_money
from starhouse.operators.dedup import first_per_key
from starhouse.operators.intervals import as_of_join, build_version_timeline
from starhouse.operators.ordering import max_before, add_running_aggregates
from starhouse.operators.skew import Probe


def join_customer_as_of_sale(
    sales: DataFrame, versions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``customer_sk`` and the given columns from the customer version effective on each ``sale_date``.

    If versions overlap, the one with the highest surrogate key is used, so the join never duplicates sales.
    """
    timeline = _build_customer_timeline(versions, columns)
    joined = as_of_join(
        sales, timeline, "customer_id", "sale_date", Probe(sales, "sale_id")
    )
    return joined.select(*sales.columns, "version.*")


def sales_by_historical_and_current_state(
    sales: DataFrame, versions: DataFrame
) -> DataFrame:
    """Aggregate revenue by the customer's state as of the sale date and the state in their latest version."""
    daily_sales = sales.groupBy("customer_id", "sale_date").agg(
        count("*").alias("transactions"), F.sum(exact_amount()).alias("amount")
    )
    latest_versions = first_per_key(versions, ["customer_id"], [desc("customer_sk")])
    historical_totals = (
        as_of_join(
            daily_sales,
            _build_customer_timeline(versions, ["state"]),
            "customer_id",
            "sale_date",
            Probe(sales, "sale_id"),
        )
        .groupBy("customer_id", col("version.state").alias("state_then"))
        .agg(
            F.sum("transactions").alias("transactions"), F.sum("amount").alias("amount")
        )
    )
    return (
        historical_totals.join(
            latest_versions.select("customer_id", col("state").alias("state_now")),
            "customer_id",
            "left",
        )
        .groupBy("state_then", "state_now")
        .agg(
            F.sum("transactions").alias("transactions"),
            count("*").alias("customers"),
            to_money(F.sum("amount")).alias("total_sales"),
        )
    )


def month_end_customer_counts(versions: DataFrame) -> DataFrame:
    """Count customers per state at the end of each month from the earliest to the latest effective date.

    Each validity interval adds +1 in its start month and -1 in its end month. Missing months are filled in
    only after taking the running total, which avoids exploding to one row per customer per month.
    """
    month_bounds = versions.agg(
        month_start(F.min("effective_date")), month_start(F.max("effective_date"))
    ).first()
    first_month, last_month = map(date_literal, month_bounds)
    intervals = (
        _build_customer_timeline(versions, ["state"])
        .withColumn(
            "until", lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
        )
        .filter(isnotnull("version.customer_sk"))
    )
    deltas = stack(
        lit(2), month_start("day"), lit(1), month_start("until"), lit(-1)
    ).alias("month", "step")
    state_window = Window.partitionBy("state").orderBy("month")
    running_counts = (
        intervals.select("version.state", deltas)
        .filter(col("month") <= last_month)
        .groupBy("state", greatest("month", first_month).alias("month"))
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "customers": F.sum("step").over(state_window),
                "through": coalesce(
                    add_months(lead("month").over(state_window), -1), last_month
                ),
            }
        )
        .filter(col("customers") > 0)
    )
    month_offset = explode(
        sequence(lit(0), months_between("through", "month").cast("int"))
    )
    month_end = last_day(add_months("month", "later")).alias("month_end")
    return running_counts.withColumn("later", month_offset).select(
        month_end, "state", "customers"
    )


def migration_flows(versions: DataFrame) -> DataFrame:
    """Aggregate customer moves between states, based on consecutive versions with different non-null states."""
    transitions = add_running_aggregates(
        versions.select("customer_id", "customer_sk", "state", "effective_date"),
        "customer_id",
        ["customer_sk"],
        previous=max_before(struct("customer_sk", "state")),
    )
    flows = (
        transitions.filter(col("previous.state") != col("state"))
        .groupBy(
            col("previous.state").alias("from_state"), col("state").alias("to_state")
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            F.max("effective_date").alias("last_move_date"),
        )
    )
    state_pair_window = Window.partitionBy(
        least("from_state", "to_state"), greatest("from_state", "to_state")
    )
    reverse_moves = F.sum("moves").over(state_pair_window) - col("moves")
    net_moves = (col("moves") - reverse_moves).alias("net_moves")
    return flows.select(
        "from_state", "to_state", "moves", "customers", net_moves, "last_move_date"
    )


def _build_customer_timeline(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    projected = versions.select(
        "customer_id", "effective_date", "expiry_date", "customer_sk", *columns
    )
    return build_version_timeline(
        projected, "customer_id", "effective_date", "expiry_date", "customer_sk"
    )
