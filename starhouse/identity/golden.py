"""Resolve customer accounts into one golden record per person.

Accounts are never merged on a single attribute, because emails get reassigned and names are not unique:

1. Accounts match if they have had the same email and similar names, meaning an edit distance of at
   most 1, or the same first letter and the same last word.
2. An account that never had an email is assigned to a person if it has the same city and state, nearly
   the same name and the same home store as one of that person's accounts, and matches no other person.

The shared walk-in account for anonymous shoppers is never merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    stack,
    struct,
    substring,
    substring_index,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from starhouse.functions.columns import ascii_lower, empty_as_null, is_filled
from starhouse.functions.money import exact_amount, to_money_or_zero
from starhouse.identity.matching import build_match_edges, normalized_email
from starhouse.model import WALK_IN_CUSTOMER
from starhouse.operators.dedup import find_duplicate_keys
from starhouse.operators.graph import connected_components
from starhouse.operators.near_matches import find_pairs_one_edit_apart
from starhouse.operators.skew import lookup
from starhouse.sources.scratch import materialize


def resolve_accounts(
    master: DataFrame, extract: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return every account in the cleaned master or later extract, with purchase metrics and a ``person`` id."""
    records = materialize(
        master.withColumn("is_later", lit(False))
        .unionByName(extract.withColumn("is_later", lit(True)))
        .select(
            "customer_id",
            empty_as_null("customer_name").alias("customer_name"),
            normalized_email().alias("email"),
            when(is_filled("city") & is_filled("state"), struct("city", "state")).alias(
                "address"
            ),
            "signup_date",
            "is_later",
        )
    )
    attributes = ("customer_name", "email", "address", "signup_date")
    email_clusters = _cluster_by_email(records).select(
        col("node").alias("customer_id"), "component"
    )
    accounts = materialize(
        records.groupBy("customer_id")
        .agg(*[_first_non_null(name, ~col("is_later")) for name in attributes])
        .join(_aggregate_purchases(sales), "customer_id", "left")
        .join(email_clusters, "customer_id", "left")
        .withColumn("person", coalesce("component", "customer_id"))
        .drop("component")
    )
    with_matches = accounts.join(
        _match_by_purchase_behavior(accounts), "customer_id", "left"
    )
    return with_matches.withColumn("person", coalesce("only_fit", "person")).drop(
        "only_fit"
    )


def build_golden_records(accounts: DataFrame) -> DataFrame:
    """Merge the output of :func:`resolve_accounts` into one row per person, keyed by their lowest account id.

    Name and email come from the account with the most transactions, and the address from the one with the
    latest purchase. Each falls back to the next account if null. Purchases are summed.
    """
    frequency_order = struct(-zeroifnull("transactions"), "customer_id")
    recency_order = struct(
        isnull("last_sale_date"), -unix_date("last_sale_date"), "customer_id"
    )
    merged = accounts.groupBy("person").agg(
        F.min("customer_id").alias("golden_id"),
        _first_non_null("customer_name", frequency_order),
        _first_non_null("email", frequency_order),
        _first_non_null("address", recency_order),
        F.min("signup_date").alias("signup_date"),
        count("*").alias("accounts"),
        zeroifnull(F.sum("transactions")).alias("transactions"),
        to_money_or_zero(F.sum("amount")).alias("total_sales"),
        F.max("last_sale_date").alias("last_sale_date"),
    )
    return merged.select(
        *["address.*" if name == "address" else name for name in merged.columns]
    ).drop("person")


def build_crosswalk(accounts: DataFrame) -> DataFrame:
    """Map every account from :func:`resolve_accounts` to its ``golden_id``, for reporting sales by person."""
    golden_ids = accounts.groupBy("person").agg(F.min("customer_id").alias("golden_id"))
    return lookup(accounts.select("customer_id", "person"), golden_ids, "person").drop(
        "person"
    )


def _first_non_null(column: str, order_by: Column) -> Column:
    return min_by(column, when(isnotnull(column), order_by)).alias(column)


def _normalize_for_matching(df: DataFrame, *required_columns: str) -> DataFrame:
    eligible = df.filter(col("customer_id") != WALK_IN_CUSTOMER).dropna(
        subset=["customer_name", *required_columns]
    )
    return eligible.withColumn("name", ascii_lower("customer_name"))


def _aggregate_purchases(sales: DataFrame) -> DataFrame:
    per_store = sales.groupBy("customer_id", "store_id").agg(
        count("*").alias("transactions"),
        F.sum(exact_amount()).alias("amount"),
        F.max("sale_date").alias("last"),
    )
    return per_store.groupBy("customer_id").agg(
        min_by("store_id", struct(-col("transactions"), "store_id")).alias(
            "home_store"
        ),
        F.sum("transactions").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.max("last").alias("last_sale_date"),
    )


def _cluster_by_email(records: DataFrame) -> DataFrame:
    name_key = concat(substring("name", 1, 1), substring_index("name", " ", -1))
    candidates = _normalize_for_matching(records, "email").select(
        "customer_id", "email", "name", name_key.alias("outline")
    )
    shared_emails = find_duplicate_keys(
        candidates.select("email", "customer_id").distinct(), "email"
    )
    candidates = materialize(lookup(candidates, shared_emails, "email", "semi"))
    # An account may have two name variants, so customer_id alone is not a unique key.
    name_variants = candidates.groupBy("email", "name").agg(
        F.min("customer_id").alias("customer_id")
    )
    name_variants = materialize(
        name_variants.withColumn(
            "key", struct("customer_id", xxhash64("email", "name"))
        )
    )
    fuzzy_pairs = find_pairs_one_edit_apart(
        name_variants, ["email"], "name", "key"
    ).select("a.customer_id", "b.customer_id")
    return connected_components(
        build_match_edges(candidates, ["email", "outline"]).unionByName(
            fuzzy_pairs.toDF("a", "b")
        )
    )


def _match_by_purchase_behavior(accounts: DataFrame) -> DataFrame:
    """Match accounts without an email to people with one, returning unambiguous matches as ``only_fit``."""
    blocking_keys = ["address", "home_store"]
    eligible = _normalize_for_matching(accounts, *blocking_keys)
    without_email = eligible.filter(isnull("email"))
    candidates = lookup(
        eligible, without_email.select(*blocking_keys).distinct(), blocking_keys, "semi"
    )
    person_with_email = when(isnotnull("email"), col("person"))
    name_variants = materialize(
        candidates.groupBy(*blocking_keys, "name").agg(
            F.min("customer_id").alias("key"),
            F.min(person_with_email).alias("least"),
            F.max(person_with_email).alias("greatest"),
        )
    )
    fuzzy_pairs = find_pairs_one_edit_apart(name_variants, blocking_keys, "name", "key")
    unique_matches = (
        fuzzy_pairs.select(stack(lit(2), "a", "b", "b", "a").alias("own", "key"))
        .join(name_variants, "key")
        .unionByName(name_variants.withColumn("own", col("key")))
        .groupBy(col("own").alias("key"))
        .agg(F.min("least").alias("only_fit"), F.max("greatest").alias("greatest"))
        .filter("only_fit = greatest")
        .join(name_variants, "key")
        .select(*blocking_keys, "name", "only_fit")
    )
    return lookup(
        without_email, unique_matches, [*blocking_keys, "name"], "inner"
    ).select("customer_id", "only_fit")
