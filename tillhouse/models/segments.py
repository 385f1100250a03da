"""Segment customers using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, greatest, lit, log1p

from tillhouse.analytics.customers import compute_rfm
from tillhouse.marts.silver import load
from tillhouse.scratch import scratch_path
from tillhouse.session import run_concurrently

NUM_SEGMENTS = 5
RFM_COLUMNS = ["recency_days", "frequency", "monetary"]
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def _fit_best_kmeans(scaled_df: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, predictionCol="cluster", seed=seed, maxIter=30, tol=0.01
        ).fit(scaled_df)

    return min(
        run_concurrently(scaled_df.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )


def segment_buyers(
    buyers: DataFrame, model_path: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each buyer a ``cluster`` from log RFM features, saving the scaler and k-means model to ``model_path``.

    If the input is empty or all features have zero variance, no model is saved and all buyers get cluster 0.
    """
    log_features = array(*(log1p(greatest(name, lit(0))) for name in RFM_COLUMNS))
    features_df = buyers.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    if (
        buyers.isEmpty()
        or not (scaler_model := scaler.fit(features_df)).std.numNonzeros()
    ):
        return buyers.withColumn("cluster", lit(0))
    PipelineModel(
        [
            scaler_model,
            _fit_best_kmeans(scaler_model.transform(features_df), num_segments),
        ]
    ).save(model_path)
    return (
        PipelineModel.load(model_path)
        .transform(features_df)
        .select(*buyers.columns, "cluster")
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM metrics and assign the buyer to one of five k-means segments."""
    return segment_buyers(
        compute_rfm(load(spark, data_dir, "silver_orders")),
        scratch_path(spark, "segments"),
    )
