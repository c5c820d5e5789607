"""Customer behaviour reports, based on dated sales of known customers, including returns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    months_between,
    posexplode,
    sequence,
    when,
)

from starhouse.functions.columns import date_literal, month_start, safe_ratio
from starhouse.functions.money import to_money, to_money_or_zero
from starhouse.operators.ordering import running_total
from starhouse.plans.star import Star
from starhouse.sources.scratch import materialize

_SCORE_LEVELS = 5
_ACTIVITY_WINDOW_DAYS = {"active_1_day": 1, "active_7_days": 7, "active_30_days": 30}


def rfm_measures(star: Star) -> DataFrame:
    """Compute each customer's recency (days since last sale), frequency (days with a sale) and total spend.

    Recency is relative to the latest sale across all customers, not the current date.
    """
    customers_df = materialize(
        star.daily("customer_id")
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_sale"),
            count("*").alias("frequency"),
            to_money_or_zero(F.sum("amount")).alias("monetary"),
        )
    )
    as_of_date = date_literal(customers_df.agg(F.max("last_sale")).first()[0])
    recency = datediff(as_of_date, "last_sale").cast("bigint")
    return customers_df.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def rfm_scores(star: Star) -> DataFrame:
    """Return :func:`rfm_measures` with a quintile score from 1 to 5 for each measure."""
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return _with_scores(rfm_measures(star), metrics)


def _with_scores(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Score each metric by the fraction of rows with a strictly lower value, so ties get the same score.

    Instead of ranking rows, a cumulative count over the distinct values finds the four exact quintile
    cutoffs, and each row is compared against them.
    """
    values = posexplode(
        array(*[metric.cast("double") for metric in metrics.values()])
    ).alias("merit", "value")
    cumulative_df = running_total(
        df.select(values).groupBy("merit", "value").count(), ["merit", "value"], "count"
    )
    row_count = expr(f"grand_total div {len(metrics)}")
    cumulative_count = col("running_total") - col("merit") * row_count
    cutoff_exprs = [
        F.min(when(cumulative_count * _SCORE_LEVELS >= row_count * level, col("value")))
        for level in range(1, _SCORE_LEVELS)
    ]
    cutoffs = dict(cumulative_df.groupBy("merit").agg(array(*cutoff_exprs)).collect())
    return df.withColumns(
        {
            name: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(index, [])),
                lit(1).cast("bigint"),
            )
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first sale month."""
    monthly_df = (
        star.dated_sales("customer_id")
        .groupBy("customer_id", month_start("sale_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    return (
        monthly_df.groupBy(
            "cohort_month",
            months_between("month", "cohort_month")
            .cast("bigint")
            .alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            to_money(F.sum("amount")).alias("total_sales"),
        )
        # Every customer in a cohort is active in its first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn(
            "retention", safe_ratio(col("active_customers"), col("cohort_size"))
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "total_sales",
        )
    )


def rolling_active(star: Star) -> DataFrame:
    """Compute exact daily counts of new customers and of distinct customers over the trailing 1, 7 and 30 days.

    To count each customer once per day, a visit counts only until that customer's next visit. Visits
    are pre-aggregated by date and by how many days they count for, so only these few aggregate rows
    are exploded across the following days.
    """
    max_days = lit(max(_ACTIVITY_WINDOW_DAYS.values()))
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    visit_counts_df = materialize(
        star.daily("customer_id")
        .select(
            "sale_date",
            least(
                datediff(lead("sale_date").over(customer_window), "sale_date"), max_days
            ).alias("stands"),
            lag("sale_date").over(customer_window).isNull().alias("is_first"),
        )
        .groupBy("sale_date", "stands", "is_first")
        .agg(count("*").alias("visits"))
    )
    days_since_visit = col("age")
    conditions = {
        name: days_since_visit < days for name, days in _ACTIVITY_WINDOW_DAYS.items()
    }
    conditions["new_customers"] = col("is_first") & (days_since_visit == 0)
    activity_df = (
        visit_counts_df.withColumn("age", explode(sequence(lit(0), col("stands") - 1)))
        .groupBy(date_add("sale_date", days_since_visit).alias("sale_date"))
        .agg(
            *[
                F.sum(when(condition, col("visits"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    calendar_df = visit_counts_df.agg(
        sequence(F.min("sale_date"), F.max("sale_date")).alias("days")
    )
    return (
        calendar_df.select(explode("days").alias("sale_date"))
        .join(activity_df, "sale_date", "left")
        .fillna(0)
    )
