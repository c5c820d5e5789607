"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from starhouse.operators.frames import repartition_by, union_all
from starhouse.operators.sieve import Sieve
from starhouse.operators.sizing import estimate_task_count
from starhouse.operators.skew import Probe
from starhouse.sources.scratch import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``rank_col``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task
    shuffles at most ``n`` rows per key, regardless of skew.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Unlike ``dropDuplicates``, the selection is deterministic."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of ``key`` and their ``count``. Only the key column is shuffled.

    Map-side aggregation of nearly unique keys saves nothing and spills to disk. Large inputs are therefore
    repartitioned first, with a partition count based on their size, and only hot keys are aggregated map-side.
    """
    keys_df = df.select(key)
    num_partitions = estimate_task_count(df)
    if num_partitions == 1:
        subsets = [keys_df]
    elif hot_keys := Probe(keys_df).hot_keys([key], num_partitions):
        is_hot = expr(hot_keys.splits_sql()) > 1
        subsets = [
            keys_df.filter(is_hot),
            repartition_by(keys_df.filter(~is_hot), key, tasks=num_partitions),
        ]
    else:
        subsets = [repartition_by(keys_df, key, tasks=num_partitions)]
    return materialize(
        union_all(subset.groupBy(key).count() for subset in subsets).filter(
            col("count") > 1
        )
    )


def merge_duplicates(
    df: DataFrame, key: str, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``merge_fn`` to rows with duplicate keys and pass the other rows through.

    Equivalent to ``merge_fn(df)``, provided it handles each key independently and leaves rows with a unique key
    unchanged. Only the key is shuffled for those rows, which is efficient when duplicates are rare.
    The input is scanned three times.
    """
    duplicate_filter = Sieve.of(find_duplicate_keys(df, key).select(key))
    return duplicate_filter.failing(df).unionByName(
        materialize(merge_fn(duplicate_filter.passing(df)))
    )
