"""Daily unit forecasts per store.

A forecast is the product of the store's baseline level, the chain-wide day-of-week share, and the chain-wide
seasonal factor for the same weeks a year earlier. Only the level is fitted per store, because daily store
volumes are too low to separate patterns from noise. All three components are medians across weeks, which
makes them robust to outliers such as bulk orders and data entry errors.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lag,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from starhouse.models.holdout import get_holdout_cutoff
from starhouse.sources.scratch import materialize

_LEVEL_WEEKS = 13
_WEEKS_PER_YEAR = 52
_SEASON_RADIUS_WEEKS = 2


def forecast_units(
    days: DataFrame, cutoff: Column, horizon_days: int = 28
) -> DataFrame:
    """Compute ``forecast_units`` per store and day after ``cutoff``, from daily ``units_sold`` up to that date."""
    history = days.filter(col("sale_date") <= cutoff).select(
        "store_id",
        greatest(zeroifnull("units_sold"), lit(0)).alias("units"),
        weekday("sale_date").alias("weekday"),
        floor(datediff(cutoff, "sale_date") / 7).alias("weeks_ago"),
    )
    weekly_units = _aggregate_weekly_store_units(history)
    forecast_date = date_add(cutoff, "days_ahead")
    seasonal_factors = _compute_seasonal_factors(
        weekly_units, weeks_ahead=math.ceil(horizon_days / 7)
    )
    seasonality = get(
        lit(seasonal_factors), floor((col("days_ahead") - 1) / 7).cast("int")
    )
    forecast = (
        col("level")
        * get(lit(_compute_weekday_shares(history)), weekday(forecast_date))
        * seasonality
    )
    return (
        weekly_units.filter(col("weeks_ago") < _LEVEL_WEEKS)
        .groupBy("store_id")
        .agg(median("units").alias("level"))
        .withColumn("days_ahead", explode(sequence(lit(1), lit(horizon_days))))
        .select(
            "store_id",
            forecast_date.alias("sale_date"),
            forecast.alias("forecast_units"),
        )
    )


def backtest(days: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast the last ``horizon_days`` from earlier data and include ``actual_units`` for comparison."""
    days = materialize(days.select("store_id", "sale_date", "units_sold"))
    forecast = forecast_units(
        days, get_holdout_cutoff(days, horizon_days), horizon_days
    )
    return forecast.join(days, ["store_id", "sale_date"], "left").select(
        "store_id",
        "sale_date",
        zeroifnull("units_sold").alias("actual_units"),
        "forecast_units",
    )


def _aggregate_weekly_store_units(history: DataFrame) -> DataFrame:
    """Return each store's weekly ``units`` since its first sale, with gaps zero-filled, and its ``age`` in weeks."""
    store_window = Window.partitionBy("store_id")
    next_sales_week = lag("weeks_ago", default=-1).over(
        store_window.orderBy("weeks_ago")
    )
    return (
        history.groupBy("store_id", "weeks_ago")
        .agg(F.sum("units").alias("units"))
        .withColumns(
            {"age": F.max("weeks_ago").over(store_window), "until": next_sales_week + 1}
        )
        .withColumn("week", explode(sequence("until", "weeks_ago")))
        .selectExpr(
            "store_id",
            "age",
            "week AS weeks_ago",
            "IF(week = weeks_ago, units, 0) AS units",
        )
    )


def _compute_weekday_shares(history: DataFrame) -> list[float]:
    """Return each weekday's normalized median share of chain-wide weekly units, starting with Monday.

    Falls back to equal shares when there is insufficient history.
    """
    shares = [
        try_divide(F.sum(when(col("weekday") == day, col("units"))), F.sum("units"))
        for day in range(7)
    ]
    weekly_shares = history.groupBy("weeks_ago").agg(array(*shares).alias("shares"))
    medians = weekly_shares.agg(
        *[median(zeroifnull(col("shares")[day])) for day in range(7)]
    ).first()
    return [share / sum(medians) for share in medians] if any(medians) else [1 / 7] * 7


def _compute_seasonal_factors(weekly_units: DataFrame, weeks_ahead: int) -> list[float]:
    """Return each forecast week's prior-year ratio of units to baseline level, or 1 if history is insufficient.

    Only stores selling before that baseline period are included, so openings are not mistaken for seasonality.
    """
    comparable_stores = weekly_units.filter(
        col("age") >= _WEEKS_PER_YEAR + _LEVEL_WEEKS
    )
    chain_totals = comparable_stores.groupBy("weeks_ago").agg(
        F.sum("units").alias("units")
    )
    prior_year_offset = col("weeks_ago") - _WEEKS_PER_YEAR

    def median_units(condition: Column) -> Column:
        return median(when(condition, col("units")))

    level = median_units(prior_year_offset.between(0, _LEVEL_WEEKS - 1))
    rolling_medians = [
        median_units(F.abs(prior_year_offset + week + 1) <= _SEASON_RADIUS_WEEKS)
        for week in range(weeks_ahead)
    ]
    return list(
        chain_totals.agg(
            *[coalesce(try_divide(units, level), lit(1.0)) for units in rolling_medians]
        ).first()
    )
