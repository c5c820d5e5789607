"""Updates and merges, expressed as change sets of row deletes and inserts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starhouse.operators.frames import repartition_by
from starhouse.operators.sieve import Sieve
from starhouse.operators.sizing import estimate_task_count
from starhouse.operators.skew import is_small
from starhouse.sources.scratch import materialize
from starhouse.sources.tables import Table

SIGN = "sign"


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style UPDATE. The condition and all assignments are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def filter_to_key_range(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Filter ``stored`` to the min/max key range of ``incoming`` to enable Parquet data skipping."""
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    return stored.filter(col(key).between(lit(min_key), lit(max_key)))


def get_matching_rows(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose unique ``key`` is in ``incoming``, prefiltering to reduce the shuffle."""
    candidates = filter_to_key_range(stored, incoming, key)
    keys = incoming.select(key)
    if not is_small(keys):
        candidates = _sifted(candidates, keys, key)
    return candidates.join(keys, key, "semi")


def compute_net_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the change set from ``old`` to ``new``: deletes with sign -1 and inserts with sign +1.

    Rows present on both sides cancel out, so a replayed update is a no-op.
    """
    return _aggregate_signed_rows(_union_with_sign(old, new))


def compute_upsert_changes(
    stored: DataFrame, new: DataFrame, updates: DataFrame, key: str, deletes: Column
) -> DataFrame:
    """Return the change set from the stored rows matching ``updates`` to ``new``, shuffling each side once.

    Equivalent to :func:`get_matching_rows` followed by :func:`compute_net_changes`. ``new`` must contain
    exactly the keys of ``updates`` that have at least one row for which ``deletes`` is not true.
    """
    keys = updates.select(key)
    if is_small(keys):
        return compute_net_changes(get_matching_rows(stored, updates, key), new)
    candidates = _sifted(filter_to_key_range(stored, updates, key), keys, key)
    tombstones = updates.filter(deletes).select(key, lit(0).alias(SIGN))
    signed = _union_with_sign(candidates, new).unionByName(
        tombstones, allowMissingColumns=True
    )
    # Size tasks to sort and aggregate one old and one new row per update, both uncompressed.
    signed = repartition_by(signed, key, tasks=estimate_task_count(updates, growth=16))
    is_updated = F.max(SIGN).over(Window.partitionBy(key)) >= 0
    return _aggregate_signed_rows(
        signed.withColumn("_is_updated", is_updated)
        .filter("_is_updated")
        .drop("_is_updated")
    )


def apply_changes_by_partition(table: Table, changes: DataFrame, key: str) -> list[str]:
    """Apply a :func:`compute_net_changes` result by rewriting whole partitions, which keeps them compacted.

    Return the labels of the rewritten partitions.
    """
    return table.rewrite(
        changes,
        partial(_merge_preserving_partitions, table, changes, key),
        gather=False,
    )


def apply_changes_by_file(
    table: Table, changes: DataFrame, key: str, batch_id: str | None = None
) -> bool:
    """Apply a :func:`compute_net_changes` result with file-level copy-on-write. Return True if there were changes.

    Inserts go to new files, and an existing file is rewritten only if it contains a deleted row, so the
    cost scales with the change set rather than the table.
    """
    if changes.isEmpty():
        return False
    deletes = changes.filter(col(SIGN) < 0)
    merge = partial(_merge_preserving_partitions, table, changes, key)
    table.rewrite_files(
        lambda df: get_matching_rows(df, deletes, key), merge, batch_id, gather=False
    )
    return True


def _sifted(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Prefilter ``stored`` with a Bloom filter of ``keys``, omitting out-of-range keys that would only saturate it."""
    return Sieve.of(filter_to_key_range(keys, stored, key)).passing(stored)


def _union_with_sign(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn(SIGN, lit(-1)).unionByName(new.withColumn(SIGN, lit(1)))


def _aggregate_signed_rows(signed: DataFrame) -> DataFrame:
    net_counts = signed.groupBy(*signed.drop(SIGN).columns).agg(F.sum(SIGN).alias(SIGN))
    return materialize(net_counts.filter(col(SIGN) != 0))


def _merge_preserving_partitions(
    table: Table, changes: DataFrame, key: str, stored: DataFrame
) -> DataFrame:
    """Merge ``changes`` into ``stored`` and return the rows partitioned for writing.

    Existing files are already partitioned. Unless they are small, their rows are rewritten by the tasks that
    read them, and only inserts and the output of a shuffle join are repartitioned.
    """
    delete_keys = changes.filter(col(SIGN) < 0).select(key)
    inserts = changes.filter(col(SIGN) > 0).drop(SIGN)
    if is_small(stored):
        merged = table.gathered(
            stored.join(delete_keys, key, "anti").unionByName(inserts)
        )
    elif is_small(delete_keys):
        merged = stored.join(delete_keys, key, "anti").unionByName(
            table.gathered(inserts)
        )
    else:
        bloom_filter = Sieve.of(delete_keys)
        false_positives = bloom_filter.passing(stored).join(delete_keys, key, "anti")
        merged = bloom_filter.failing(stored).unionByName(
            table.gathered(false_positives.unionByName(inserts))
        )
    return merged.select(*stored.columns)
