"""Matching rules for linking accounts that belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    trim,
    when,
)

from starhouse.functions.columns import all_of, ascii_lower, is_filled
from starhouse.operators.graph import connected_components
from starhouse.operators.near_matches import find_pairs_one_edit_apart
from starhouse.operators.pairs import find_large_groups, generate_group_pairs
from starhouse.operators.skew import lookup
from starhouse.sources.scratch import materialize

LOCATION_COLUMNS = ("city", "state")


def normalized_email() -> Column:
    """Trim and lowercase ``email``. Values without an ``@``, such as the shared placeholder ``none``, become null."""
    return when(col("email").contains("@"), ascii_lower(trim("email")))


def build_match_edges(accounts: DataFrame, match_keys: Sequence[str]) -> DataFrame:
    """Build edges connecting accounts that have the same values for ``match_keys``.

    Each account is linked only to the lowest id in its group, so a group of n accounts yields n - 1 edges.
    """
    representatives = accounts.groupBy(*match_keys).agg(
        F.min("customer_id").alias("a"), F.max("customer_id").alias("last")
    )
    representatives = materialize(representatives.filter("a != last").drop("last"))
    return (
        lookup(accounts, representatives, match_keys, "inner")
        .select("a", col("customer_id").alias("b"))
        .filter("a != b")
    )


def find_fuzzy_name_matches(customers: DataFrame) -> DataFrame:
    """Find pairs of customers in the same city and state whose names are within edit distance 1.

    Full names are compared, ignoring ASCII case. The search runs on distinct name variants, and only
    the matches are expanded to customer pairs.
    """
    variant_columns = [*LOCATION_COLUMNS, "name"]
    candidates = materialize(
        customers.filter(
            all_of(map(is_filled, ("customer_name", *LOCATION_COLUMNS)))
        ).select(
            "customer_id", *LOCATION_COLUMNS, ascii_lower("customer_name").alias("name")
        )
    )
    name_variants = materialize(
        candidates.groupBy(*variant_columns).agg(
            F.min("customer_id").alias("spelling_id"), count("*").alias("users")
        )
    )
    customer_variants = materialize(
        lookup(candidates, name_variants, variant_columns).drop("name")
    )

    duplicates = customer_variants.filter(col("users") > 1)
    exact_pairs = generate_group_pairs(
        duplicates,
        ["spelling_id"],
        "customer_id",
        find_large_groups(duplicates, ["spelling_id"]),
        LOCATION_COLUMNS,
    )

    variant_pairs = materialize(
        find_pairs_one_edit_apart(
            name_variants, LOCATION_COLUMNS, "name", "spelling_id"
        )
    )
    # Keep the more frequent variant on the side of the join that can be salted.
    symmetric_pairs = variant_pairs.select(
        stack(lit(2), "a", "b", "b", "a").alias("spelling_id", "other_id")
    )
    variant_counts = name_variants.select(
        col("spelling_id").alias("other_id"), col("users").alias("other_users")
    )
    smaller_side = materialize(
        lookup(
            customer_variants,
            symmetric_pairs.join(variant_counts, "other_id"),
            "spelling_id",
            "inner",
        )
        .filter("(users, spelling_id) < (other_users, other_id)")
        .select(col("other_id").alias("spelling_id"), col("customer_id").alias("b"))
    )
    fuzzy_pairs = lookup(
        customer_variants, smaller_side, "spelling_id", "inner"
    ).withColumnRenamed("customer_id", "a")

    def format_matches(pairs: DataFrame, distance: int) -> DataFrame:
        ids = least("a", "b").alias("customer_id_a"), greatest("a", "b").alias(
            "customer_id_b"
        )
        return pairs.select(
            *ids, *LOCATION_COLUMNS, lit(distance).cast("bigint").alias("edit_distance")
        )

    return format_matches(exact_pairs, 0).unionByName(format_matches(fuzzy_pairs, 1))


def find_email_clusters(raw_accounts: DataFrame) -> DataFrame:
    """Cluster customer ids that are linked by shared emails, directly or transitively.

    Takes raw rows so that every email an id has ever had is considered. Each cluster is identified by its
    lowest id, and an unlinked id forms a singleton cluster.
    """
    accounts = raw_accounts.select(
        trim("customer_id").alias("customer_id"), normalized_email().alias("email")
    )
    accounts = accounts.filter(is_filled("customer_id"))
    components = connected_components(
        build_match_edges(accounts.filter(isnotnull("email")), ["email"])
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
