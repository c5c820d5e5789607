"""Lateness and uptime monitors for the point-of-sale feed. All rows count, even duplicates and those without a key.

Arrival timestamps are timezone-naive and never converted, so the session time zone has no effect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    day,
    isnull,
    lag,
    lit,
    make_timestamp_ntz,
    month,
    trim,
    when,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from starhouse.functions.columns import is_filled
from starhouse.functions.parsing import parse_date
from starhouse.sources.tables import Table
from starhouse.streaming.batches import build_overwrite_writer

_SESSION_TYPES = {
    "store_id": "string",
    "spell_start": "timestamp_ntz",
    "spell_end": "timestamp_ntz",
    "delivered_rows": "bigint",
    "silence_seconds": "bigint",
}


def monitor_lateness(
    deliveries: DataFrame, table: Table, allowed_days: int = 2
) -> DataStreamWriter:
    """Maintain counts of delivered, late and undated rows per arrival hour."""
    received_at = col("received_at")
    hour = make_timestamp_ntz(
        year(received_at),
        month(received_at),
        day(received_at),
        F.hour(received_at),
        lit(0),
        lit(0),
    )
    delay_days = datediff(received_at.cast("date"), parse_date(col("sale_date"))).cast(
        "bigint"
    )
    hourly_df = (
        deliveries.select(hour.alias("arrival_hour"), delay_days.alias("delay"))
        .groupBy("arrival_hour")
        .agg(
            count("*").alias("delivered_rows"),
            count_if(col("delay") > allowed_days).alias("late_rows"),
            count_if(isnull("delay")).alias("undated_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    table.create_if_missing(dict(hourly_df.dtypes))
    return build_overwrite_writer(hourly_df, table)


def monitor_uptime(
    deliveries: DataFrame, table: Table, longest_pause_days: int = 2
) -> DataStreamWriter:
    """Maintain each store's delivery sessions and the inactivity gap before each session.

    Session windows would sort all of a store's rows in one task. Since a gap within a day cannot end a
    session, the stream tracks only each day's first and last arrival and derives sessions from those.
    """
    if longest_pause_days < 1:
        raise ValueError("The longest pause within a spell must be at least one day.")
    daily_df = (
        deliveries.select(trim("store_id").alias("store_id"), "received_at")
        .filter(is_filled("store_id"))
        .groupBy("store_id", col("received_at").cast("date").alias("day"))
        .agg(
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
            count("*").alias("rows"),
        )
    )
    table.create_if_missing(_SESSION_TYPES)
    return build_overwrite_writer(
        daily_df, table, lambda df: _sessionize(df, timedelta(days=longest_pause_days))
    )


def _sessionize(daily_df: DataFrame, max_gap: timedelta) -> DataFrame:
    store_window = Window.partitionBy("store_id").orderBy("day")
    gap = col("first") - lag("last").over(store_window)
    return (
        daily_df.withColumn("silence", when(gap > lit(max_gap), gap.cast("bigint")))
        .withColumn("spell", count("silence").over(store_window))
        .groupBy("store_id", "spell")
        .agg(
            F.min("first").alias("spell_start"),
            F.max("last").alias("spell_end"),
            F.sum("rows").alias("delivered_rows"),
            F.max("silence").alias("silence_seconds"),
        )
        .drop("spell")
    )
