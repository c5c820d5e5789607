"""Derive a change set from two full snapshots, for sources without a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, isnull, struct, when

from starhouse.functions.columns import any_field_differs, names_where_true
from starhouse.model import Dimension


def diff_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return members added, removed or changed between two cleaned snapshots, with old and new tracked values."""
    key = dimension.key
    attributes = dimension.entity.attributes
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(any_field_differs("old", "new", attributes), "changed")
    )
    changed_columns = array_join(
        names_where_true(
            {name: any_field_differs("old", "new", [name]) for name in attributes}
        ),
        ",",
    )
    return (
        old_snapshot.select(key, struct(*attributes).alias("old"))
        .join(new_snapshot.select(key, struct(*attributes).alias("new")), key, "full")
        .filter(change_type.isNotNull())
        .select(
            key,
            change_type.alias("change_type"),
            when(change_type == "changed", changed_columns).alias("changed_columns"),
            *[
                col(side)[name].alias(f"{side}_{name}")
                for side in ("old", "new")
                for name in dimension.tracked
            ],
        )
    )
