"""Quantile sketches with bounded relative error, stored as DataFrame rows.

A sketch counts values in buckets that grow geometrically (Masson, Rim and Lee, "DDSketch", 2019).
Sketches merge by adding counts, so the result is independent of partitioning, and each group's
sketch has at most a few thousand rows regardless of group size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    isnotnull,
    log,
    rint,
    signum,
    when,
    zeroifnull,
)


def build_quantile_sketch(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    relative_error: float = 0.01,
) -> DataFrame:
    """Return the ``count`` of values in each bucket (``level``) per group, ignoring nulls."""
    log_step = 2 * math.log1p(relative_error)
    magnitude = zeroifnull(exp(rint(log(F.abs(value_col)) / log_step) * log_step))
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, (signum(value_col) * magnitude).alias("level"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one sketch per group."""
    return sketches.groupBy(*group_cols, "level").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and, for each named quantile, the lowest level at which the CDF reaches it."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("count").over(window.orderBy("level")) / F.sum("count").over(window)
    estimates = [
        F.min(when(col("reached") >= q, col("level"))).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), *estimates)
    )
