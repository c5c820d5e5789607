"""Row numbers and running aggregates over data too large for a single task.

A window sends each group to a single task, and an unpartitioned window sends the entire dataset.
These operators instead range-partition and sort the rows, compute within each partition, and combine
the results using small per-partition summaries. The sorted partitions are materialized first, because
Spark would choose different range boundaries on each recomputation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    zeroifnull,
)

from starhouse.operators.skew import Probe
from starhouse.sources.scratch import materialize

Order = Sequence[Column | str]

_PARTITION_ID = "_slice"
_POSITION = "_position"


def add_row_number(
    df: DataFrame, order_by: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers sorted by ``order_by``, starting at ``after + 1``."""
    sorted_df = _sort_into_partitions(df, order_by)
    return sorted_df.withColumn(
        output_col, _place(_collect_partition_summaries(sorted_df)) + after
    ).drop(_PARTITION_ID, _POSITION)


def running_total(df: DataFrame, order_by: Order, value_col: str) -> DataFrame:
    """Add a 1-based row number (``place``) and the ``running_total`` and ``grand_total`` of a non-null column."""
    sorted_df = _sort_into_partitions(df, order_by)
    summaries = _collect_partition_summaries(sorted_df, F.sum(value_col).alias("total"))
    data_type = df.select(F.sum(value_col)).dtypes[0][1]
    *offsets, grand_total = accumulate(
        (summary.total for summary in summaries), initial=0
    )
    window = (
        Window.partitionBy(_PARTITION_ID)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.withColumns(
        {
            "place": _place(summaries),
            "running_total": F.sum(value_col).over(window)
            + _lookup_by_partition(summaries, offsets, data_type),
            "grand_total": lit(str(grand_total)).cast(data_type),
        }
    ).drop(_PARTITION_ID, _POSITION)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows of a group, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, which is null or 0 for a group's first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows. Equivalent to ``lag`` for a struct that starts with the sort key."""
    return RunningAggregate(value, F.max, greatest)


def max_after(value: Column) -> RunningAggregate:
    """Return the maximum over following rows."""
    return RunningAggregate(value, F.max, greatest, looks_ahead=True)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows. Equivalent to ``lead`` for a struct that starts with the sort key."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def add_running_aggregates(
    df: DataFrame, key: str, order_by: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, null where the window frame is empty.

    ``key`` must be non-null and ``order_by`` must be unique within a key. Uses regular window
    functions unless a hot key is detected.
    """
    if not Probe(df).hot_keys([key]):
        return df.withColumns(
            {name: agg.over(agg.value, [key], order_by) for name, agg in aggs.items()}
        )

    sorted_df = _sort_into_partitions(df, [key, *order_by])
    # Only a partition's first and last keys can span partitions, so both broadcasts hold two rows per partition.
    boundary_keys = sorted_df.groupBy(_PARTITION_ID).agg(
        array(F.min(key), F.max(key)).alias("ends")
    )
    boundary_keys = boundary_keys.select(_PARTITION_ID, explode("ends").alias(key))
    cross_partition_aggs = (
        sorted_df.join(broadcast(boundary_keys), [_PARTITION_ID, key], "semi")
        .groupBy(_PARTITION_ID, key)
        .agg(*[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()])
        .select(
            _PARTITION_ID,
            key,
            *[
                agg.over(col(name), [key], [_PARTITION_ID]).alias(f"_{name}")
                for name, agg in aggs.items()
            ],
        )
    )
    result_cols = [
        agg.combine(
            agg.over(agg.value, [_PARTITION_ID, key], order_by), col(f"_{name}")
        ).alias(name)
        for name, agg in aggs.items()
    ]
    return sorted_df.join(
        broadcast(cross_partition_aggs), [_PARTITION_ID, key], "left"
    ).select(*df.columns, *result_cols)


def add_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each key, sorted by ``order_by``."""
    return add_running_aggregates(
        df, key, order_by, **{output_col: sum_before(lit(1))}
    ).withColumn(output_col, zeroifnull(output_col) + 1)


def _sort_into_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                _PARTITION_ID: spark_partition_id(),
                _POSITION: monotonically_increasing_id(),
            }
        )
    )


def _collect_partition_summaries(
    sorted_df: DataFrame, *extra_aggs: Column
) -> list[Row]:
    """Collect one summary row per partition, in partition order. Bounded by the shuffle partition count."""
    grouped = sorted_df.groupBy(col(_PARTITION_ID).alias("number"))
    return sorted(
        grouped.agg(
            F.min(_POSITION).alias("start"), F.count("*").alias("size"), *extra_aggs
        ).collect()
    )


def _place(summaries: list[Row]) -> Column:
    preceding_counts = accumulate((summary.size for summary in summaries), initial=0)
    offsets = [
        count + 1 - summary.start for summary, count in zip(summaries, preceding_counts)
    ]
    return col(_POSITION) + _lookup_by_partition(summaries, offsets, "bigint")


def _lookup_by_partition(summaries: list[Row], values: list, data_type: str) -> Column:
    """Look up the value for each row's partition in a constant array, passed to Spark as one string literal."""
    values_by_partition = {
        summary.number: value for summary, value in zip(summaries, values)
    }
    serialized = ",".join(
        str(values_by_partition.get(i, 0))
        for i in range(max(values_by_partition, default=0) + 1)
    )
    return get(
        split(lit(serialized), ",").cast(f"array<{data_type}>"), col(_PARTITION_ID)
    )
