"""Repeat purchase propensity model.

The model is trained on customer features as of one horizon before the cutoff, labelled by whether the customer
purchased again. It then scores the same features computed as of the cutoff.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    isnotnull,
    lit,
    log1p,
    when,
)

from starhouse.models.holdout import get_holdout_cutoff
from starhouse.sources.scratch import materialize

# Unlike lifetime counts, fixed lookback windows keep features consistent between training and inference.
_LOOK_BACK_DAYS = (30, 90, 180, 360)
_FEATURES = [
    "log_recency",
    "recency_days",
    *(f"log_visits_{days}" for days in _LOOK_BACK_DAYS),
]


def predict_return(
    visits: DataFrame, cutoff: Column, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's ``recency_days`` and purchase ``probability`` within the horizon after ``cutoff``.

    ``visits`` has one row per customer and purchase date. Rows after the cutoff are ignored.
    """
    history = visits.filter(col("sale_date") <= cutoff)
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    train_df = materialize(
        _build_labeled_features(history, date_sub(cutoff, horizon_days))
    )
    customers = _build_labeled_features(history, cutoff)

    total_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = customers.withColumn(
            "probability", lit((positive_count + 1) / (total_count + 2))
        )
    else:
        model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5).fit(
            assembler.transform(train_df)
        )
        scored = customers.withColumn("probability", _probability_expr(model))
    return scored.select("customer_id", "recency_days", "probability")


def backtest(visits: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Predict purchases in the last ``horizon_days`` from earlier data and include the ``bought_again`` outcome."""
    visits = materialize(visits.select("customer_id", "sale_date"))
    cutoff = get_holdout_cutoff(visits, horizon_days)
    outcomes = visits.groupBy("customer_id").agg(
        (F.max("sale_date") > cutoff).alias("bought_again")
    )
    results = predict_return(visits, cutoff, horizon_days).join(outcomes, "customer_id")
    return results.select("customer_id", "recency_days", "bought_again", "probability")


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Build a column expression for the model's predicted probability.

    ``transform`` would send the model's training summary to the executors, and with it the SparkSession, which
    cannot be serialized once it has observed a metric.
    """
    terms = [
        col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients.toArray(), strict=True)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_labeled_features(visits: DataFrame, as_of: Column) -> DataFrame:
    """Build features for customers who had purchased by ``as_of``, with ``label`` indicating a later purchase."""
    days_ago = datediff(as_of, "sale_date")
    return (
        visits.groupBy("customer_id")
        .agg(
            F.min(when(days_ago >= 0, days_ago)).cast("bigint").alias("recency_days"),
            *[
                log1p(count_if(days_ago.between(0, days - 1))).alias(
                    f"log_visits_{days}"
                )
                for days in _LOOK_BACK_DAYS
            ],
            F.max(days_ago < 0).cast("double").alias("label"),
        )
        .filter(isnotnull("recency_days"))
        .withColumn("log_recency", log1p("recency_days"))
    )
