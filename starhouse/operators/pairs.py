"""Pair generation within groups, for queries whose output is inherently pairwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from starhouse.operators.skew import lookup
from starhouse.sources.scratch import materialize

BLOCK_SIZE = 200


def find_large_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the groups with more than ``BLOCK_SIZE`` items, along with their ``size``."""
    return materialize(
        df.groupBy(*group_cols)
        .agg(count("*").alias("size"))
        .filter(col("size") > BLOCK_SIZE)
    )


def generate_group_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    large_groups: DataFrame | None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each pair of distinct items in a group once, as ``a`` < ``b``, with the group and ``carried`` columns.

    Any groups from :func:`find_large_groups` are split into blocks, and each block pair gets its own
    join key. This spreads their pairs evenly, with no task holding an entire large group.
    Callers should first filter out items that cannot contribute to their result.
    """
    with_size = (
        df.withColumn("size", lit(1))
        if large_groups is None
        else lookup(df, large_groups, group_cols)
    )
    num_blocks = coalesce(ceil(col("size") / BLOCK_SIZE), lit(1)).cast("int")
    block_pair_cols = {"_low": least("_own", "_met"), "_high": greatest("_own", "_met")}
    replicated = (
        with_size.withColumn("_own", pmod(F.hash(item_col), num_blocks))
        .withColumn("_met", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(block_pair_cols)
    )
    join_keys = [*group_cols, *carried, *block_pair_cols]
    left, right = (
        replicated.select(*join_keys, item_col, "_own").toDF(
            *join_keys, side, f"_block_{side}"
        )
        for side in ("a", "b")
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("a < b AND (_block_a != _block_b OR _low = _high)")
        .select(*group_cols, *carried, "a", "b")
    )
