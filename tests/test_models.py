"""Test the ML models against simple baselines on holdout data, and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starhouse.baskets.affinity import Baskets
from starhouse.model import PRODUCTS, SALES
from starhouse.models import (
    categories,
    demand,
    queries,
    recommendations,
    repeat_purchase,
    segments,
)
from starhouse.models.holdout import get_holdout_cutoff
from starhouse.plans.silver import clean_input
from starhouse.plans.star import Star
from starhouse.sources.scratch import materialize
from tests.support import run_reference_query, assert_same_rows, create_df, collect_rows


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_compact_and_use_standardized_features(spark, medium):
    result = (
        queries.customer_segments(spark, medium.folder)
        .orderBy("customer_id")
        .toPandas()
    )
    rfm = run_reference_query(
        medium,
        "SELECT recency_days, frequency, monetary FROM customer_rfm ORDER BY customer_id",
    )
    log_rfm = np.log1p(np.maximum(np.array(rfm), 0))
    points = result[["recency_z", "frequency_z", "monetary_z"]].to_numpy()
    assert np.allclose(points, (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0))

    labels = result.segment.to_numpy()
    assert set(labels) == set(range(5))
    distances = squared_distances(
        points,
        np.array([points[labels == segment].mean(axis=0) for segment in range(5)]),
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * min(
        k_means_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    rows = [(f"C{i}", min(i, distinct - 1) * 30, 1, -5.0) for i in range(60)]
    rfm = create_df(
        spark,
        "customer_id string, recency_days long, frequency long, monetary double",
        rows,
    )
    result = (
        segments.segment_customers(rfm)
        .select("segment", "frequency_z", "monetary_z")
        .distinct()
    )
    assert_same_rows(
        result, [(segment, 0.0, 0.0) for segment in range(min(distinct, 5))]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_constant_features_standardize_to_zero_regardless_of_partitioning(
    spark, partitions
):
    exprs = (
        "id AS customer_id",
        "id AS recency_days",
        "1 AS frequency",
        "19.99D AS monetary",
    )
    rfm = spark.range(0, 1234, numPartitions=partitions).selectExpr(*exprs)
    assert collect_rows(
        segments.standardize(rfm).select("frequency_z", "monetary_z").distinct()
    ) == [(0.0, 0.0)]


def test_scores_customers_after_session_has_used_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    # Even-numbered customers stay active all year; odd-numbered customers churn early.
    day_offsets = [
        (i, day) for i in range(20) for day in range(i, 100 if i % 2 else 400, 20)
    ]
    visits = [
        (f"C{i}", date(2025, 1, 1) + timedelta(days=day)) for i, day in day_offsets
    ]
    scores = repeat_purchase.backtest(
        create_df(spark, "customer_id string, sale_date date", visits)
    ).collect()
    assert len(scores) == 20
    assert all(
        0 < row.probability < 1 and (row.probability > 0.5) == row.bought_again
        for row in scores
    )


def test_repeat_purchase_scores_beat_recency_and_base_rate_baselines(spark, medium):
    scored = queries.repeat_purchase_scores(spark, medium.folder).toPandas()
    expected = run_reference_query(
        medium,
        "SELECT customer_id, min(cutoff - sale_date) FILTER (sale_date <= cutoff) AS days, bool_or(sale_date > cutoff)"
        " FROM (SELECT *, max(sale_date) OVER () - 90 AS cutoff FROM dated_customer_sales)"
        " GROUP BY customer_id HAVING days IS NOT NULL",
    )
    assert_same_rows(
        scored.drop(columns="probability").itertuples(index=False), expected
    )
    labels = scored.bought_again
    assert scored.probability.between(0, 1).all()
    assert area_under_curve(scored.probability, labels) > area_under_curve(
        -scored.recency_days, labels
    )
    assert ((scored.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_forecast_beats_zero_and_seasonal_naive_baselines(spark, medium):
    forecast = queries.store_demand_forecast(spark, medium.folder).toPandas()
    daily_sales = run_reference_query(
        medium,
        "SELECT store_id, sale_date, coalesce(sum(quantity), 0) FROM sales_summary"
        " WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL",
    )
    units = {
        (store, day.toordinal()): units_sold for store, day, units_sold in daily_sales
    }
    cutoff = max(day for _, day in units) - 28
    forecast_keys = [
        (row.store_id, row.sale_date.toordinal()) for row in forecast.itertuples()
    ]
    stores = {store for store, day in units if day <= cutoff}
    assert sorted(forecast_keys) == sorted(
        (store, cutoff + horizon) for store in stores for horizon in range(1, 29)
    )
    assert list(forecast.actual_units) == [units.get(key, 0) for key in forecast_keys]

    def mse(predicted) -> float:
        return ((forecast.actual_units - predicted) ** 2).mean()

    seasonal_naive = [
        units.get((store, cutoff - (cutoff - day) % 7), 0)
        for store, day in forecast_keys
    ]
    assert (
        np.isfinite(forecast.forecast_units).all()
        and (forecast.forecast_units >= 0).all()
    )
    assert mse(forecast.forecast_units) < min(mse(0), mse(seasonal_naive))


def test_forecast_captures_weekly_seasonality_despite_outlier(spark):
    cutoff = date(2026, 6, 28)
    days = [cutoff - timedelta(days=offset) for offset in range(500)]
    rows = [
        ("S", day, 10**9 if day == cutoff else 200 if day.weekday() == 5 else 100)
        for day in days
    ]
    history = create_df(spark, "store_id string, sale_date date, units_sold long", rows)
    for _, day, units in collect_rows(demand.forecast_units(history, lit(cutoff))):
        assert units == pytest.approx(200 if day.weekday() == 5 else 100, rel=0.3)


def test_sales_after_cutoff_do_not_leak_into_predictions(small):
    star = Star.from_inputs(small)
    for key_column, predict in (
        ("customer_id", repeat_purchase.predict_return),
        ("store_id", demand.forecast_units),
    ):
        daily_sales = materialize(star.daily(key_column))
        cutoff = get_holdout_cutoff(daily_sales, 90)
        assert_same_rows(
            predict(daily_sales, cutoff),
            predict(daily_sales.where(col("sale_date") <= cutoff), cutoff),
        )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, medium
):
    recommended = (
        queries.product_recommendations(spark, medium.folder)
        .orderBy("rec_rank")
        .toPandas()
    )
    purchases = run_reference_query(
        medium,
        "SELECT DISTINCT customer_id, product_id, sale_date > max(sale_date) OVER () - 90"
        " FROM dated_customer_sales WHERE product_id IS NOT NULL AND customer_id <> 'CU1'",
    )
    purchases = pd.DataFrame(
        purchases, columns=["customer_id", "product_id", "is_later"]
    )
    train, holdout = (
        purchases[purchases.is_later == flag].groupby("customer_id").product_id.agg(set)
        for flag in (0, 1)
    )
    buyer_counts = purchases[~purchases.is_later].product_id.value_counts()
    popular = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    assert set(recommended.customer_id) == set(train.index)
    for customer, rows in recommended.groupby("customer_id"):
        candidates = [product for product in popular if product not in train[customer]]
        assert (
            list(rows.rec_rank) == list(range(1, 11))
            and rows.score.is_monotonic_decreasing
        )
        assert len(set(rows.product_id) & set(candidates)) == 10
        hits += len(set(rows.product_id) & holdout.get(customer, set()))
        baseline_hits += len(set(candidates[:10]) & holdout.get(customer, set()))
    assert hits > baseline_hits


@pytest.mark.parametrize("count", [1, 10])
def test_recommendations_match_exact_top_k_over_all_products(small, count):
    baskets = Baskets.from_sales(clean_input(small, SALES))
    purchases = baskets.items.toPandas()
    interactions = pd.crosstab(purchases.customer_id, purchases.product_id).clip(
        upper=1
    )
    rules = recommendations.mine_association_rules(baskets).toPandas()
    confidence = (
        purchases.merge(rules)
        .pivot_table("confidence", "customer_id", "companion", "max")
        .reindex_like(interactions)
        .fillna(0)
    )
    popularity = interactions.sum() / interactions.to_numpy().sum()
    scores = (
        confidence.div(interactions.sum(axis=1), axis=0)
        .clip(lower=popularity, axis=1)
        .where(interactions == 0)
    )
    recommended = (
        recommendations.recommend(baskets, count).orderBy("rec_rank").toPandas()
    )
    assert set(recommended.customer_id) == set(interactions.index)
    for customer, rows in recommended.groupby("customer_id"):
        assert np.allclose(rows.score, scores.loc[customer].dropna().nlargest(count))


def test_category_imputation_meets_holdout_accuracy_threshold(spark, medium):
    predictions = queries.product_category_fill(spark, medium.folder).toPandas()
    holdout = predictions.dropna(subset="known_category")
    assert len(holdout) >= 100 and predictions.predicted_category.notna().all()
    assert (holdout.known_category == holdout.predicted_category).mean() >= 0.75


def test_category_imputation_ignores_case_and_holdout_labels(spark):
    # These products are synthetic.
    rows = [
        ("P1", "Red Lamp", "Light", 1.0),
        ("P2", "Red Boot", "Shoes", 1.0),
        ("P3", "Tall Boot", "Shoes", 1.0),
        ("P4", "RED LAMP", "", 1.0),
        ("P5", "red lamp", "Secret", 1.0),
        ("P6", "?", None, 1.0),
        ("P7", "", None, 1.0),
    ]
    expected = [("P4", None, "Light"), ("P5", "Secret", "Light"), ("P6", None, "Shoes")]
    assert_same_rows(
        categories.impute_and_evaluate(create_df(spark, PRODUCTS.types, rows)), expected
    )
    assert_same_rows(
        categories.impute_and_evaluate(create_df(spark, PRODUCTS.types, rows[4:5])),
        [("P5", "Secret", None)],
    )
