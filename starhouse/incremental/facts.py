"""Apply the sales change feed to the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, stack, when

from starhouse.functions.columns import month_label, month_start
from starhouse.functions.money import exact_amount, to_money_or_zero
from starhouse.history.as_of import join_customer_as_of_sale
from starhouse.model import DIM_CUSTOMER, SALES
from starhouse.operators.dedup import first_per_key, find_duplicate_keys
from starhouse.operators.merge import (
    SIGN,
    apply_changes_by_partition,
    filter_to_key_range,
    get_matching_rows,
    compute_net_changes,
    compute_upsert_changes,
)
from starhouse.operators.sieve import Sieve
from starhouse.operators.skew import is_small, lookup
from starhouse.plans.gold import resolve_surrogate_keys
from starhouse.plans.silver import cast_and_drop_missing_ids
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.scratch import materialize


def get_latest_updates(feed: DataFrame) -> DataFrame:
    """Return the latest update per sale, cleaned with the silver rules. Updates with a missing id are dropped."""
    is_void = coalesce("is_void", lit(False)).alias("is_void")
    updates = cast_and_drop_missing_ids(feed, SALES, "update_id", is_void)
    return materialize(first_per_key(updates, ["sale_id"], [desc("update_id")]))


def append_new_sales(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append sales that are not yet in the fact table, keyed to current customer versions.

    Existing rows are never rewritten, and reloading a batch is a no-op.
    """
    incoming = get_latest_updates(feed).filter(~col("is_void"))
    existing_ids = filter_to_key_range(
        warehouse.fact.read(), incoming, "sale_id"
    ).select("sale_id")
    warehouse.fact.append(
        resolve_surrogate_keys(
            warehouse, incoming.join(existing_ids, "sale_id", "anti")
        )
    )


def compute_fact_changes(
    warehouse: Warehouse, updates: DataFrame, keep_versions: bool = False
) -> DataFrame:
    """Compute the fact rows to delete (sign -1) and insert (sign +1) for the output of :func:`get_latest_updates`.

    New rows reference current customer versions. With ``keep_versions``, an updated sale whose
    ``customer_id`` is unchanged keeps its existing ``customer_sk``.
    """
    existing = warehouse.fact.read()
    upserts = updates.filter(~col("is_void"))
    incoming = resolve_surrogate_keys(warehouse, upserts)
    if not keep_versions:
        return compute_upsert_changes(
            existing, incoming, updates, "sale_id", deletes=col("is_void")
        )
    replaced = materialize(get_matching_rows(existing, updates, "sale_id"))
    versions = warehouse.dimension(DIM_CUSTOMER).read()
    with_customer_id = lookup(
        replaced, versions.select("customer_sk", "customer_id"), "customer_sk", "inner"
    )
    preserved_keys = with_customer_id.join(
        upserts, ["sale_id", "customer_id"], "semi"
    ).selectExpr("sale_id", "customer_sk AS stored_sk")
    incoming = incoming.join(preserved_keys, "sale_id", "left")
    incoming = incoming.withColumn(
        "customer_sk", coalesce("stored_sk", "customer_sk")
    ).drop("stored_sk")
    return compute_net_changes(replaced, incoming)


def merge_updates(warehouse: Warehouse, feed: DataFrame) -> list[str]:
    """Insert new sales, update corrected ones and delete voided ones. Return the rewritten months.

    A month partition is rewritten only if one of its rows changes, and all partitions are committed atomically.
    """
    return apply_changes_by_partition(
        warehouse.fact,
        compute_fact_changes(warehouse, get_latest_updates(feed)),
        "sale_id",
    )


def reassign_customer_keys(warehouse: Warehouse) -> list[str]:
    """Re-key existing sales to the customer version valid on the sale date. Return the rewritten months.

    Needed after a history backfill, since sales reference the version that was current at load time. A sale
    keeps its key if no version covers its date. Only customers with multiple versions are considered.
    """
    versions = warehouse.dimension(DIM_CUSTOMER).read()
    fact = warehouse.fact.read()
    multi_version_customers = materialize(
        lookup(
            versions,
            find_duplicate_keys(versions, "customer_id"),
            "customer_id",
            "semi",
        )
    )
    customer_keys = multi_version_customers.select("customer_sk", "customer_id")
    candidates = (
        fact
        if is_small(customer_keys)
        else Sieve.of(customer_keys.select("customer_sk")).passing(fact)
    )
    sales = materialize(lookup(candidates, customer_keys, "customer_sk", "inner"))
    sales_as_of = join_customer_as_of_sale(
        sales.withColumnRenamed("customer_sk", "stored_sk"), multi_version_customers, []
    )
    signed_keys = stack(lit(2), "stored_sk", lit(-1), "rebound_sk", lit(1)).alias(
        "customer_sk", SIGN
    )
    mismatched = sales_as_of.withColumnRenamed("customer_sk", "rebound_sk").filter(
        "rebound_sk != stored_sk"
    )
    changes = materialize(
        mismatched.select("*", signed_keys).select(*fact.columns, SIGN)
    )
    return apply_changes_by_partition(warehouse.fact, changes, "sale_id")


def compare_months(
    before: DataFrame, after: DataFrame, rewritten_months: list[str]
) -> DataFrame:
    """Compare monthly row counts and revenue before and after :func:`merge_updates`, flagging rewritten months."""
    combined = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    is_after = col("is_after")
    return (
        combined.groupBy(month_start("sale_date").alias("sale_month"))
        .agg(
            count_if(~is_after).alias("rows_before"),
            count_if(is_after).alias("rows_after"),
            to_money_or_zero(F.sum(when(~is_after, exact_amount()))).alias(
                "sales_before"
            ),
            to_money_or_zero(F.sum(when(is_after, exact_amount()))).alias(
                "sales_after"
            ),
        )
        .withColumn("rewritten", month_label("sale_month").isin(rewritten_months))
    )
