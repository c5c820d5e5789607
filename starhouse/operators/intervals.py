"""Point-in-time lookups against versions whose validity intervals may overlap or have gaps.

A range join would compare each row with every version of its key, which for a hot key is quadratic
and runs in a single task. Instead, versions are flattened into a timeline with at most one entry
per key and day, and rows are matched to it with a sort-based as-of join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    last,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from starhouse.functions.columns import date_literal
from starhouse.operators.skew import SALT, Probe, lookup
from starhouse.sources.scratch import materialize

_DAY_COUNT = date.max.toordinal()
_LEVELS = _DAY_COUNT.bit_length()


def build_version_timeline(
    versions: DataFrame, key: str, start: str, end: str, rank: str
) -> DataFrame:
    """Return ``key``, ``day`` and a ``version`` struct for each day on which the active version may change.

    A version is active from ``start`` (inclusive, unbounded if null) to ``end`` (exclusive). Overlaps
    resolve to the highest ``rank``, which must be a unique integer. ``version`` holds the columns of
    the version active from that day on; its fields are all null when no version is active.
    """
    intervals = versions.select(
        key, rank, _day_number(start).alias("_from"), _day_number(end).alias("_until")
    ).filter(col("_from") < col("_until"))

    # XOR each version's rank at both endpoints. When exactly one version is active, the running XOR is its rank.
    events = intervals.select(
        key,
        rank,
        stack(lit(2), "_from", lit(1), "_until", lit(-1)).alias("_day", "_step"),
    )
    window = Window.partitionBy(key).orderBy("_day")
    boundaries = materialize(
        events.groupBy(key, "_day")
        .agg(F.sum("_step").alias("_open"), bit_xor(rank).alias(rank))
        .withColumns(
            {"_open": F.sum("_open").over(window), rank: bit_xor(rank).over(window)}
        )
    )
    non_overlapping = boundaries.filter("_open <= 1").select(
        key, "_day", when(col("_open") == 1, col(rank)).alias(rank)
    )
    active_ranks = non_overlapping.unionByName(
        _resolve_overlaps(boundaries.filter("_open > 1"), intervals, key, rank)
    )
    return active_ranks.join(versions, [key, rank], "left").select(
        key,
        date_add(date_literal(date.min), "_day").alias("day"),
        struct(
            *[name for name in versions.columns if name not in (key, start, end)]
        ).alias("version"),
    )


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    key: str,
    date_col: str,
    sampler: Probe | None = None,
) -> DataFrame:
    """Add the ``version`` of the latest :func:`build_version_timeline` entry on or before each row's ``date_col``.

    ``version`` is null if the date is null or precedes the key's first entry. Rows are shuffled once.
    Hot keys are salted across several tasks, with the key's timeline replicated to each.
    """
    hot_keys = (sampler or Probe(df)).hot_keys([key])
    combined = hot_keys.scatter(df).unionByName(
        hot_keys.replicate(timeline.withColumnRenamed("day", date_col)),
        allowMissingColumns=True,
    )
    is_input_row = isnull("version")
    window = (
        Window.partitionBy(key, SALT)
        .orderBy(date_col, is_input_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = combined.withColumn(
        "_in_force", last("version", ignorenulls=True).over(window)
    )
    return forward_filled.filter(is_input_row).select(
        *df.columns, col("_in_force").alias("version")
    )


def _resolve_overlaps(
    boundaries: DataFrame, intervals: DataFrame, key: str, rank: str
) -> DataFrame:
    """Find the highest active rank at each boundary, using equi-joins on segment tree blocks.

    Days are grouped into aligned blocks of 1, 2, 4, ... days. An interval is covered by the first and
    last blocks of each size that it fully contains, and a day belongs to one block of each size. The
    cost per version and per day is therefore constant, however many versions overlap.
    """
    levels = explode(sequence(lit(0), lit(_LEVELS - 1)))
    first_block = expr("-shiftright(-_from, _level)")
    last_block = expr("shiftright(_until, _level) - 1")
    max_rank_per_block = (
        lookup(intervals, boundaries.select(key).distinct(), key, "semi")
        .withColumn("_level", levels)
        .filter(first_block <= last_block)
        .withColumn("_block", explode(array(first_block, last_block)))
        .groupBy(key, "_level", "_block")
        .agg(F.max(rank).alias(rank))
    )
    return (
        boundaries.select(key, "_day", levels.alias("_level"))
        .withColumn("_block", expr("shiftright(_day, _level)"))
        .join(max_rank_per_block.hint("merge"), [key, "_level", "_block"])
        .groupBy(key, "_day")
        .agg(F.max(rank).alias(rank))
    )


def _day_number(date_col: str) -> Column:
    """Return the days since 0001-01-01, clamped to the supported date range, or 0 for null."""
    return least(
        greatest(datediff(date_col, date_literal(date.min)), lit(0)), lit(_DAY_COUNT)
    )
