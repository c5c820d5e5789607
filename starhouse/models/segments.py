"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from starhouse.operators.frames import run_concurrently
from starhouse.sources.scratch import materialize

_FEATURES = {
    "recency_z": "recency_days",
    "frequency_z": "frequency",
    "monetary_z": "monetary",
}

# Only random initialization guarantees k distinct initial centroids, but k-means|| usually gives a better fit.
_INIT_MODES = ("k-means||", "k-means||", "random")


def standardize(rfm: DataFrame) -> DataFrame:
    """Return z-scores of the log-transformed RFM measures, using 0 for a constant measure."""
    log_features = {
        name: log1p(greatest(measure, lit(0))) for name, measure in _FEATURES.items()
    }
    # Merging partial aggregates adds rounding error to a constant's stddev, so detect constants with min and max.
    stddevs = {
        name: when(F.min(value) < F.max(value), stddev_pop(value))
        for name, value in log_features.items()
    }
    moments = rfm.agg(
        *[array(avg(value), stddevs[name]) for name, value in log_features.items()]
    ).first()
    z_scores = [
        ((value - mean) / stddev if stddev else lit(0.0)).alias(name)
        for (name, value), (mean, stddev) in zip(log_features.items(), moments)
    ]
    return rfm.select("customer_id", *z_scores)


def segment_customers(
    rfm: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's z-scores and ``segment``, using the best of several k-means runs.

    Customers with identical features are collapsed into one weighted training point. If there are at most
    ``num_segments`` distinct points, each becomes its own segment.
    """
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    customers = standardize(rfm)
    distinct_points = materialize(customers.groupBy(*_FEATURES).count())
    feature_array = array(*_FEATURES)
    sample_points = sorted(
        point
        for (point,) in distinct_points.select(feature_array).take(num_segments + 1)
    )
    if len(sample_points) <= num_segments:
        centroids = lit(sample_points).cast("array<array<double>>")
        return customers.withColumn(
            "segment", array_position(centroids, feature_array) - 1
        )
    train_df = assembler.transform(distinct_points)

    def fit_kmeans(run_index: int) -> KMeansModel:
        init_params = {"initMode": _INIT_MODES[run_index], "seed": seed + run_index}
        return KMeans(
            k=num_segments, weightCol="count", maxIter=40, tol=0.005, **init_params
        ).fit(train_df)

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        num_empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost

    best_model = min(
        run_concurrently(rfm.sparkSession, fit_kmeans, range(len(_INIT_MODES))),
        key=evaluate_model,
    )
    segment = col("prediction").cast("bigint").alias("segment")
    return best_model.transform(assembler.transform(customers)).select(
        "customer_id", *_FEATURES, segment
    )
