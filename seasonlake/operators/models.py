"""Small models, fitted with MLlib and returned as plain column expressions.

This keeps scoring in whole-stage codegen. Insufficient training data yields a constant prediction, not an error.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.cluster import SavedResult, map_concurrently, save_with_metrics

# Just enough regularisation to keep weights finite when features are collinear or perfectly separate the classes.
_REGULARISATION = 1e-3

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_KMEANS_SEEDS = (1, 2, 3)


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability that the boolean ``label_col`` is true."""
    training = _prepare_training_set(df, feature_cols, label_col)
    if not training.metrics["varies"]:
        positive_count = (training.metrics["mean"] or 0) * training.count
        return F.lit((positive_count + 1) / (training.count + 2))
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(
        _with_feature_vector(training.rows, feature_cols)
    )
    return 1 / (
        1 + F.exp(-_weighted_sum(feature_cols, model.coefficients, model.intercept))
    )


def fit_linear_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a least-squares regression and return the predicted value of ``label_col``."""
    training = _prepare_training_set(df, feature_cols, label_col)
    if not training.metrics["varies"]:
        return F.lit(training.metrics["mean"] or 0.0)
    model = LinearRegression(regParam=_REGULARISATION, solver="normal").fit(
        _with_feature_vector(training.rows, feature_cols)
    )
    return _weighted_sum(feature_cols, model.coefficients, model.intercept)


def fit_kmeans(df: DataFrame, feature_cols: Sequence[str], num_clusters: int) -> Column:
    """Fit k-means and return the index of the nearest centroid. Centroids are sorted by their coordinates."""
    # Skip training if there are no more distinct points than clusters: each point is its own centroid.
    centroids = [
        list(point)
        for point in df.select(*feature_cols).distinct().take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        centroids = _find_best_centroids(
            _with_feature_vector(df, feature_cols), num_clusters
        )
    distances = F.array(
        *(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(feature_cols, centroid)
            )
            for centroid in sorted(centroids)
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _find_best_centroids(
    features_df: DataFrame, num_clusters: int
) -> list[list[float]]:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed).fit(features_df)

    models = map_concurrently(features_df.sparkSession, fit, _KMEANS_SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _prepare_training_set(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> SavedResult:
    training_df = df.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    return save_with_metrics(
        training_df, mean=F.avg("label"), varies=F.min("label") < F.max("label")
    )


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*feature_cols).cast("array<double>"))
    )


def _weighted_sum(
    feature_cols: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (F.col(name) * float(weight) for name, weight in zip(feature_cols, weights)),
        F.lit(intercept),
    )
