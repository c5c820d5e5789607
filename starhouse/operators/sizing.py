"""DataFrame size estimates. These affect only how work is distributed, never the results."""

import math

from pyspark.sql import DataFrame, SparkSession


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is far too high after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_task_count(df: DataFrame, growth: int = 2) -> int:
    """Estimate the task count for data that expands to ``growth`` times the size of its source files.

    Targets ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` per task. AQE coalesces shuffle partitions up
    to that size, but never creates more than ``spark.sql.shuffle.partitions``. Sources of unknown size are ignored.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    default_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    source_sizes = [
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    ]
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    bytes_per_task = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return max(
        1,
        math.ceil(
            growth
            * sum(size for size in source_sizes if size < default_size)
            / bytes_per_task
        ),
    )
