"""Audit and repair an SCD Type 2 dimension. Each member's versions are ordered by surrogate key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starhouse.functions.columns import any_of, any_field_differs, names_where_true
from starhouse.model import OPEN_END_DATE, Dimension
from starhouse.operators.ordering import (
    RunningAggregate,
    max_after,
    max_before,
    min_after,
    add_group_row_number,
    add_running_aggregates,
)
from starhouse.operators.skew import lookup
from starhouse.sources.scratch import materialize
from starhouse.sources.tables import Table


def get_version_history(
    versions: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return all versions of the business keys in ``members``, sorted, with a 1-based ``version_no``."""
    key = dimension.key
    member_versions = lookup(
        versions, members.select(key).distinct(), key, "semi"
    ).select(*versions.columns)
    return add_group_row_number(
        member_versions, key, [dimension.surrogate], "version_no"
    ).orderBy(key, dimension.surrogate)


def get_latest_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's latest version by surrogate key, ignoring ``is_current``, with a ``version_count``."""
    return (
        versions.groupBy(dimension.key)
        .agg(
            max_by(struct(*versions.columns), dimension.surrogate).alias("latest"),
            count("*").alias("version_count"),
        )
        .select("latest.*", "version_count")
    )


def find_scd_violations(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and ``fault``: incorrect current flags, gaps, overlaps and invalid intervals."""
    is_current = col("is_current")
    start = col("effective_date")
    end = col("expiry_date")
    with_aggregates = add_running_aggregates(
        versions.select(dimension.surrogate, dimension.key, start, end, is_current),
        dimension.key,
        [dimension.surrogate],
        next=_next_version(dimension),
        current_earlier=max_before(is_current),
        current_later=max_after(is_current),
    )
    violations = {
        "no_current": isnull("next") & ~greatest(is_current, "current_earlier"),
        "extra_current": is_current & col("current_later"),
        "flag_mismatch": is_current != (end == lit(OPEN_END_DATE)),
        "missing_start": start.isNull(),
        "negative_interval": end < start,
        "gap": end < col("next.effective_date"),
        "overlap": end > col("next.effective_date"),
    }
    return with_aggregates.select(
        dimension.surrogate,
        dimension.key,
        explode(names_where_true(violations)).alias("fault"),
    )


def repair_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Make each member's validity intervals contiguous and mark only its last version as current.

    Changed rows are flagged as ``repaired``. Effective dates are trusted, but forced to be non-decreasing.
    No rows are added or removed, so the fact table's foreign keys stay valid.
    """
    with_aggregates = add_running_aggregates(
        versions,
        dimension.key,
        [dimension.surrogate],
        next=_next_version(dimension),
        latest_start=max_before(col("effective_date")),
    )
    start = greatest("effective_date", "latest_start")
    next_start = greatest(start, "next.effective_date")
    is_last = isnull("next")
    corrected_columns = {
        "effective_date": start,
        "expiry_date": when(is_last, lit(OPEN_END_DATE)).otherwise(
            coalesce(next_start, "expiry_date")
        ),
        "is_current": is_last,
    }
    is_repaired = any_of(
        ~value.eqNullSafe(col(name)) for name, value in corrected_columns.items()
    )
    return with_aggregates.withColumns(
        {**corrected_columns, "repaired": is_repaired}
    ).select(*dimension.columns, "repaired")


def repair_and_overwrite(
    table: Table, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Overwrite a dimension table with the result of :func:`repair_versions` and return that result.

    ``versions`` may come from the table itself or from a legacy source.
    """
    repaired = materialize(repair_versions(versions, dimension))
    table.replace(repaired.drop("repaired"))
    return repaired


def build_surrogate_key_mapping(
    old_versions: DataFrame, rebuilt: DataFrame, dimension: Dimension
) -> DataFrame:
    """Map each old surrogate key to the member's key in a rebuilt dimension; ``status`` reports any data loss."""
    old_key = f"old_{dimension.surrogate}"
    new_key = f"new_{dimension.surrogate}"

    def prepare_join_side(
        df: DataFrame, struct_alias: str, surrogate_alias: str
    ) -> DataFrame:
        tracked = struct(*dimension.tracked).alias(struct_alias)
        return df.select(
            dimension.key, col(dimension.surrogate).alias(surrogate_alias), tracked
        )

    status = (
        when(isnull(new_key), "dropped")
        .when(any_field_differs("old", "new", dimension.tracked), "address_lost")
        .otherwise("same_address")
    )
    joined = lookup(
        prepare_join_side(old_versions, "old", old_key),
        prepare_join_side(rebuilt, "new", new_key),
        dimension.key,
    )
    return joined.select(old_key, dimension.key, new_key, status.alias("status"))


def _next_version(dimension: Dimension) -> RunningAggregate:
    return min_after(struct(dimension.surrogate, "effective_date"))
