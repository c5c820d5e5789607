"""Skew-aware joins using key salting.

AQE's skew join optimization applies only when both join inputs come directly from a shuffle, so it
misses a table that was just deduplicated or aggregated on the join key. This module salts hot keys
explicitly: their rows are distributed across several tasks, and the few matching rows on the other
side are replicated to each task.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starhouse.operators.frames import repartition_by
from starhouse.operators.sizing import broadcast_limit, estimated_bytes
from starhouse.sources.scratch import materialize

SALT = "_salt"

_SAMPLE_ONE_IN = 100
_MIN_SAMPLE_COUNT = 20


def is_small(frame: DataFrame) -> bool:
    """True if the frame's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(frame) <= broadcast_limit(frame.sparkSession)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys too frequent for a single task, grouped by the number of salt buckets they need."""

    keys: Sequence[str]
    hashes_by_splits: Mapping[int, Sequence[int]]
    row_id: str | None = None

    def __bool__(self) -> bool:
        return bool(self.hashes_by_splits)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is deterministic, so a retried task sends every row to the same partition. It is derived from
        the unique ``row_id`` if present, which preserves column pruning and predicate pushdown. Otherwise it
        is derived from all columns plus the partition ID, which helps spread duplicate rows.
        """
        hash_cols = (
            [self.row_id]
            if self.row_id in rows.columns
            else [*rows.columns, spark_partition_id()]
        )
        return rows.withColumn(SALT, pmod(F.hash(*hash_cols), expr(self.splits_sql())))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return table.withColumn(
            SALT, explode(sequence(lit(0), expr(self.splits_sql()) - 1))
        )

    def splits_sql(self, qualifier: str = "") -> str:
        """Return a SQL expression for a key's salt bucket count, which is 1 unless the key is hot."""
        key_hash = f"xxhash64({', '.join(f'{qualifier}`{key}`' for key in self.keys)})"
        cases = [
            f"WHEN {key_hash} IN ({', '.join(map(str, hashes))}) THEN {num_splits}"
            for num_splits, hashes in self.hashes_by_splits.items()
        ]
        return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"


@dataclass(frozen=True)
class Probe:
    """Detect key skew from a 1% sample. Sampling affects only how work is distributed, never the results.

    Given a unique ``row_id``, rows are sampled by its hash. Spark can push that filter down to the scan, so a
    deduplication on that ID is not computed in full just for the sample. To check several keys, list them
    in ``columns``: the sample is then materialized on first use, so the input is scanned only once.
    """

    rows: DataFrame
    row_id: str | None = None
    columns: Sequence[str] = ()

    def hot_keys(self, keys: Sequence[str], tasks: int = 1) -> HotKeys:
        """Find the keys, including null, that would fill more than half of an average shuffle partition.

        There are at most two hot keys per partition, and none for a small DataFrame. Pass ``tasks``
        if the shuffle may use more partitions than ``spark.sql.shuffle.partitions``.
        """
        if is_small(self.rows):
            return HotKeys(keys, {}, self.row_id)
        max_hot_keys = 2 * max(
            tasks, int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        hashes = self._picked.select(xxhash64(*keys).alias("hash"))
        counts = dict(
            hashes.rollup("hash").count().orderBy(desc("count")).take(max_hot_keys + 1)
        )
        sample_size = counts.pop(None, 0)
        hashes_by_splits = defaultdict(list)
        for key_hash, count in counts.items():
            if count >= _MIN_SAMPLE_COUNT and count * max_hot_keys > sample_size:
                hashes_by_splits[
                    2 ** math.ceil(math.log2(2 * count * max_hot_keys / sample_size))
                ].append(key_hash)
        return HotKeys(keys, dict(hashes_by_splits), self.row_id)

    def common_keys(self, key: str, limit: int) -> DataFrame:
        """Return up to ``limit`` of the most frequent ``key`` values in the sample."""
        return (
            self._picked.groupBy(key)
            .count()
            .orderBy(desc("count"), key)
            .limit(limit)
            .select(key)
        )

    @cached_property
    def _picked(self) -> DataFrame:
        if self.row_id is None:
            sample = self.rows.sample(1 / _SAMPLE_ONE_IN, seed=0)
        else:
            sample = self.rows.filter(
                xxhash64(self.row_id).between(0, 2**64 // _SAMPLE_ONE_IN)
            )
        return (
            materialize(sample.select(*self.columns))
            if len(self.columns) > 1
            else sample
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    probe: Probe | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has few rows per key.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, with hot keys
    salted. ``how`` is left, inner, semi or anti. Pass ``probe`` if the same keys can be sampled more
    cheaply than from ``rows``, for example upstream of an earlier join. A shuffle join uses ``tasks``
    partitions if that exceeds ``spark.sql.shuffle.partitions``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(table):
        return rows.join(broadcast(table), join_keys, how)
    hot_keys = (probe or Probe(rows)).hot_keys(join_keys, tasks)
    if hot_keys:
        rows = hot_keys.scatter(rows)
        table = hot_keys.replicate(table)
        join_keys = [*join_keys, SALT]
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(tasks, *join_keys)
    joined = rows.join(table, join_keys, how)
    return joined.drop(SALT) if hot_keys else joined


def split_lookup(
    rows: DataFrame, table: DataFrame, key: str, probe: Probe, tasks: int = 1
) -> DataFrame:
    """Run a left :func:`lookup`, using a broadcast join for the most frequent keys. Scans ``rows`` twice.

    The table rows for those keys are broadcast twice, for the inner join and the anti join, so they are limited
    to half the broadcast threshold. Input that fits in one task is not worth splitting.
    """
    broadcast_budget = broadcast_limit(rows.sparkSession) // 2
    if tasks == 1 or broadcast_budget <= 0 or is_small(table):
        return lookup(rows, table, key, probe=probe, tasks=tasks)
    frequent_keys = probe.common_keys(
        key, table.count() * broadcast_budget // estimated_bytes(table)
    )
    broadcast_table = broadcast(
        materialize(table.join(broadcast(frequent_keys), key, "semi"))
    )
    shuffle_joined = lookup(
        rows.join(broadcast_table, key, "anti"), table, key, probe=probe, tasks=tasks
    )
    return rows.join(broadcast_table, key).unionByName(shuffle_joined)


def expand(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    probe: Probe | None = None,
    block_rows: int = 1000,
    tasks: int = 1,
) -> DataFrame:
    """Run a many-to-many left join in which both sides may be skewed.

    For keys with more than ``block_rows`` rows in ``table``, both sides are split into blocks, and each block
    pair gets its own join key. This balances the join output across tasks, not just the input.
    """
    skewed_keys = (
        table.groupBy(key)
        .agg(F.count("*").alias("_matches"))
        .filter(col("_matches") > block_rows)
    )
    if skewed_keys.isEmpty():
        return lookup(rows, table, key, probe=probe, tasks=tasks)
    row_counts = rows.groupBy(key).count().join(skewed_keys, key)
    block_counts = array(
        *[ceil(col(name) / block_rows) for name in ("count", "_matches")]
    )
    blocks_per_key = materialize(row_counts.select(key, block_counts.alias("_blocks")))
    join_keys = [key, "_block_0", "_block_1"]

    def partition_into_blocks(df: DataFrame, side: int) -> DataFrame:
        num_blocks = coalesce("_blocks", lit([1, 1]))
        replicated = (
            lookup(df, blocks_per_key, key)
            .withColumn(f"_block_{side}", pmod(xxhash64(*df.columns), num_blocks[side]))
            .withColumn(
                f"_block_{1 - side}",
                explode(sequence(lit(0), num_blocks[1 - side] - 1)),
            )
        )
        return repartition_by(replicated, *join_keys)

    right = (
        partition_into_blocks(table, 1)
        .withColumnRenamed("_blocks", "_met")
        .hint("merge")
    )
    # Drop the unmatched rows produced by an empty block of a skewed key; their matches are in other blocks.
    return (
        partition_into_blocks(rows, 0)
        .join(right, join_keys, "left")
        .filter("_blocks <=> _met")
        .drop("_blocks", "_met", *join_keys[1:])
    )
