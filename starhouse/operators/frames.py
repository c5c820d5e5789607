"""Helpers for creating, combining and repartitioning DataFrames, and for running jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from one or more literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    structs = [
        struct(
            *[
                lit(value).cast(schema[name]).alias(name)
                for name, value in zip(schema, row, strict=True)
            ]
        )
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(data_type).alias(name) for name, data_type in schema.items()]
    )


def repartition_by(df: DataFrame, *keys: str, tasks: int = 1) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE cannot coalesce small but compute-heavy partitions.

    The partition count is the greater of ``tasks`` and ``spark.sql.shuffle.partitions``.
    """
    return df.repartition(
        max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``func`` on a few independent items, one thread each, so small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
