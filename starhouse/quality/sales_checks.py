"""Validation of silver sales against the master tables, and audit sampling."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starhouse.functions.money import exact_amount, to_money
from starhouse.model import WALK_IN_CUSTOMER, Dimension
from starhouse.operators.frames import union_labelled
from starhouse.operators.intervals import as_of_join
from starhouse.operators.ordering import (
    add_group_row_number,
    add_running_aggregates,
    sum_before,
)
from starhouse.operators.skew import Probe, lookup
from starhouse.sources.scratch import materialize

_MEMBER_KEY = ["dimension", "natural_key"]
_SAMPLE_BUCKET_BITS = 10


def find_orphan_keys(
    sales_df: DataFrame, master_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return foreign keys in sales that are missing from their master table, with revenue and date range."""
    master_keys = {
        d.role: df.select(col(d.key).alias("natural_key"))
        for d, df in master_dfs.items()
    }
    return (
        _unpivot_dimension_keys(sales_df, master_dfs)
        .groupBy(*_MEMBER_KEY)
        .agg(
            count("*").alias("sale_count"),
            to_money(F.sum("amount")).alias("total_sales"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
        .join(union_labelled(master_keys, "dimension"), _MEMBER_KEY, "anti")
    )


def find_members_without_sales(
    sales_df: DataFrame, dim_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the dimension rows whose natural key is not referenced by any sale."""
    columns = ["surrogate_key", "natural_key", "member_name"]
    members = {
        d.role: df.select(d.surrogate, d.key, f"{d.role}_name").toDF(*columns)
        for d, df in dim_dfs.items()
    }
    # Materialize, or Spark would push the join into the union and recompute this side for each dimension.
    sales_keys_df = materialize(
        _unpivot_dimension_keys(sales_df, dim_dfs).select(*_MEMBER_KEY).distinct()
    )
    return (
        union_labelled(members, "dimension")
        .join(sales_keys_df, _MEMBER_KEY, "anti")
        .select("dimension", *columns)
    )


def _unpivot_dimension_keys(
    sales_df: DataFrame, dimensions: Iterable[Dimension]
) -> DataFrame:
    """Unpivot to one row per sale and dimension, so that a single scan covers all foreign keys."""
    keys = [col(dimension.key).alias(dimension.role) for dimension in dimensions]
    return sales_df.withColumn("amount", exact_amount()).unpivot(
        ["sale_date", "amount"], keys, *_MEMBER_KEY
    )


def find_sales_before_signup(sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return customers with sales dated before signup, which a point-in-time lookup would leave unmatched."""
    signups_df = customers_df.select("customer_id", "signup_date")
    return (
        lookup(sales_df, signups_df, "customer_id", "inner", Probe(sales_df, "sale_id"))
        .filter(col("sale_date") < col("signup_date"))
        .groupBy("customer_id", "signup_date")
        .agg(
            count("*").alias("early_sales"),
            to_money(F.sum(exact_amount())).alias("early_amount"),
            F.min("sale_date").alias("first_sale_date"),
        )
        .withColumn(
            "days_early", datediff("signup_date", "first_sale_date").cast("bigint")
        )
    )


def check_list_prices(sales_df: DataFrame, list_prices_df: DataFrame) -> DataFrame:
    """Classify each sale's unit price as at, below or above its product's ``list_price``, or unknown."""
    diff = col("unit_price") - col("list_price")
    status = (
        when(diff == 0, "at_list")
        .when(diff < 0, "below_list")
        .when(diff > 0, "above_list")
        .otherwise("unknown")
    )
    return lookup(
        sales_df, list_prices_df, "product_id", probe=Probe(sales_df, "sale_id")
    ).select(
        "sale_id",
        "product_id",
        "unit_price",
        "list_price",
        diff.alias("price_gap"),
        status.alias("status"),
    )


def match_returns(sales_df: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product on or before the return date.

    ``status`` is the first that applies: ``untraceable`` for a null date or a walk-in customer; ``no_purchase``;
    ``excess_units`` if cumulative returns against the purchase exceed its quantity; ``unknown_price``;
    ``over_refunded`` if the refund per unit exceeds the purchase price; otherwise ``matched``.
    """
    is_traceable = isnotnull("sale_date") & (col("customer_id") != WALK_IN_CUSTOMER)
    sales_df = sales_df.withColumn("holding", struct("customer_id", "product_id"))
    returns_df = materialize(sales_df.filter("quantity < 0"))
    purchases_df = sales_df.filter(is_traceable & (col("quantity") > 0))
    candidates_df = lookup(
        purchases_df,
        returns_df.select("holding").distinct(),
        "holding",
        "semi",
        Probe(purchases_df, "sale_id"),
    )
    latest_per_day_df = candidates_df.groupBy(
        "holding", col("sale_date").alias("day")
    ).agg(
        F.max(struct("sale_id", "sale_date", "quantity", "unit_price")).alias("version")
    )
    joined_df = as_of_join(returns_df, latest_per_day_df, "holding", "sale_date")
    joined_df = materialize(
        joined_df.withColumn("undone", coalesce("version.sale_id", "sale_id"))
    )
    returned_units = -(col("quantity") + zeroifnull("earlier"))
    status = (
        when(~is_traceable, "untraceable")
        .when(isnull("version"), "no_purchase")
        .when(returned_units > col("version.quantity"), "excess_units")
        .when(isnull("unit_price") | isnull("version.unit_price"), "unknown_price")
        .when(col("unit_price") > col("version.unit_price"), "over_refunded")
        .otherwise("matched")
    )
    return add_running_aggregates(
        joined_df,
        "undone",
        ["sale_date", "sale_id"],
        earlier=sum_before(col("quantity")),
    ).select(
        "sale_id",
        "customer_id",
        "product_id",
        "sales_amount",
        col("version.sale_id").alias("purchase_id"),
        datediff("sale_date", "version.sale_date").cast("bigint").alias("days_kept"),
        status.alias("status"),
    )


def audit_sample(sales_df: DataFrame, seed: int, one_in: int = 100) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each store's n sales, with weights that sum to n.

    Selects the sales with the lowest hashes of the seed and sale ID, so the sample is independent of
    row order. A histogram of the hashes gives each store's cutoff bucket. Only sales up to that
    bucket are ranked, which avoids sorting all of a large store's sales.
    """
    df = sales_df.select("sale_id", "store_id", "sale_date", "sales_amount")
    df = df.withColumn("lot", xxhash64(lit(seed), "sale_id"))
    df = df.withColumn("band", shiftright("lot", 64 - _SAMPLE_BUCKET_BITS))
    window = Window.partitionBy("store_id")
    cutoffs_df = materialize(
        df.groupBy("store_id", "band")
        .count()
        .withColumns(
            {
                "sales": F.sum("count").over(window),
                "reached": F.sum("count").over(window.orderBy("band")),
            }
        )
        .withColumn("picks", ceil(col("sales") / one_in))
        .filter(col("reached") >= col("picks"))
        .groupBy("store_id", "sales", "picks")
        .agg(F.min("band").alias("last_band"))
    )
    candidates_df = materialize(
        lookup(df, cutoffs_df, "store_id", "inner").filter(
            col("band") <= col("last_band")
        )
    )
    weight = (col("sales") / col("picks")).alias("sample_weight")
    return (
        add_group_row_number(candidates_df, "store_id", ["lot", "sale_id"], "place")
        .filter(col("place") <= col("picks"))
        .select("sale_id", "store_id", "sale_date", "sales_amount", weight)
    )
