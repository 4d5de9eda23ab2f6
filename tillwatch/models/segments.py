"""Behavioural segmentation using k-means on standardized per-user summary features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from tillwatch.models.classifier import build_feature_stages

SEGMENT_FEATURES = {
    "sources": "source_count",
    "activity": "log1p(total_transactions)",
    "spend": "log1p(avg_amount)",
    "reach": "log1p(unique_cities)",
}


def build_user_features(summary_df: DataFrame) -> DataFrame:
    """Select the four per-user segmentation features from ``marts.user_summary``."""
    return summary_df.filter("user_id IS NOT NULL").selectExpr(
        "user_id",
        "total_transactions",
        "greatest(avg_amount, 0D) AS avg_amount",
        "source_count",
        "unique_cities",
    )


def fit_segments(
    features_df: DataFrame,
    n_segments: int = 5,
    min_explained: float = 0.5,
    attempts: int = 10,
) -> PipelineModel:
    """Fit the scaler and k-means model. Requires at least one user.

    k-means is retried with a new seed if a cluster is empty or the explained variance ratio is
    below ``min_explained``. Raises ``ValueError`` if all ``attempts`` fail.
    """
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    preprocessor = Pipeline(
        stages=[*build_feature_stages(SEGMENT_FEATURES, "point"), scaler]
    ).fit(features_df)
    scaled_df = preprocessor.transform(features_df)
    n_nonconstant_features = sum(std > 0 for std in preprocessor.stages[-1].std)

    for seed in range(attempts):
        kmeans = KMeans(k=n_segments, seed=seed, initSteps=3, maxIter=50, tol=0.01)
        kmeans_model = kmeans.setPredictionCol("segment").fit(scaled_df)
        cluster_sizes = kmeans_model.summary.clusterSizes
        cost = kmeans_model.summary.trainingCost
        if cost < 1e-9 or (
            all(cluster_sizes)
            and cost
            <= n_nonconstant_features * (sum(cluster_sizes) - 1) * (1 - min_explained)
        ):
            return PipelineModel([*preprocessor.stages, kmeans_model])
    raise ValueError(
        f"No {n_segments} segments explained {min_explained:.0%} of the variance"
    )


def with_segment(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``segment`` column assigning each user, including unseen ones, to the nearest centroid."""
    return model.transform(features_df).selectExpr(*features_df.columns, "segment")
