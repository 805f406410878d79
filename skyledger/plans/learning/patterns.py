"""Climate clustering and multivariate anomaly detection."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import is_finite
from skyledger.jobs import job
from skyledger.observations import is_identified, observations
from skyledger.schema import (
    DEW_POINT,
    EPOCH,
    FEELS_LIKE,
    HUMIDITY,
    PLACE_KEY,
    TEMP,
    WIND,
)
from skyledger.sources.datasets import read_weather
from skyledger.workspace import materialize

_CLIMATE_FEATURES = {"avg_temp_c": TEMP, "avg_humidity": HUMIDITY, "avg_wind_kph": WIND}
_ANOMALY_FEATURES = (TEMP, FEELS_LIKE, DEW_POINT, HUMIDITY)

# Correlation matrix eigenvalues below this fraction of the largest are rounding error and treated as zero.
_SINGULARITY_TOLERANCE = 1e-12


def _filter_finite(weather: DataFrame, columns: Sequence[str]) -> DataFrame:
    for column in columns:
        weather = weather.filter(is_finite(column))
    return weather


def cluster_climates(
    weather: DataFrame, num_clusters: int = 4, min_observations: int = 24, seed: int = 1
) -> DataFrame:
    """Return mean temperature, humidity and wind, and their k-means cluster, per place with enough observations."""
    places = materialize(
        observations(
            _filter_finite(weather, list(_CLIMATE_FEATURES.values())),
            **_CLIMATE_FEATURES
        )
        .groupBy(*PLACE_KEY)
        .agg(
            F.count("*").alias("observations"),
            *[F.avg(name).alias(name) for name in _CLIMATE_FEATURES]
        )
        .filter(F.col("observations") >= min_observations)
        .drop("observations")
    )
    moments = places.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in _CLIMATE_FEATURES]
    ).first()
    if not any(stddev for _, stddev in moments):
        return places.withColumn("cluster_id", F.lit(0))
    standardized = [
        (F.col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(_CLIMATE_FEATURES, moments)
    ]
    features_df = places.withColumn("features", array_to_vector(F.array(*standardized)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def find_anomalous_readings(weather: DataFrame, threshold: float = 40) -> DataFrame:
    """Find multivariate outliers across temperature, feels-like temperature, dew point and humidity.

    The score is the squared Mahalanobis distance from the mean of all distinct readings.
    """
    valid_rows = _filter_finite(weather.filter(is_identified()), _ANOMALY_FEATURES)
    readings = materialize(
        valid_rows.select(*PLACE_KEY, EPOCH, *_ANOMALY_FEATURES).distinct()
    )
    scored = readings.withColumn(
        "score", _squared_mahalanobis(readings, _ANOMALY_FEATURES)
    )
    return (
        scored.filter(F.col("score") > threshold)
        .groupBy(*PLACE_KEY, EPOCH)
        .agg(F.max("score").alias("anomaly_score"))
    )


def _squared_mahalanobis(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build the squared Mahalanobis distance expression, or null if the covariance matrix is singular.

    Only the means and covariances are collected to the driver.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means, covariances = df.agg(
        F.array(*map(F.avg, columns)),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, covariances):
        covariance[i, j] = covariance[j, i] = value or 0
    if _is_singular(covariance):
        return F.lit(None).cast("double")
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centred = [F.col(name) - mean for name, mean in zip(columns, means)]
    return sum(
        F.pow(sum(float(weight) * value for weight, value in zip(row, centred)), 2)
        for row in whitening
    )


def _is_singular(covariance: np.ndarray) -> bool:
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return True
    eigenvalues = np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))
    return bool(eigenvalues[0] <= _SINGULARITY_TOLERANCE * eigenvalues[-1])


@job
def cluster_place_climates(
    spark: SparkSession, data_dir: str, kinds: int = 4
) -> DataFrame:
    """Cluster places by their mean temperature, humidity and wind."""
    return cluster_climates(read_weather(spark, data_dir), kinds)


@job
def detect_unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the covariance of four related measurements and flag anomalous readings."""
    return find_anomalous_readings(read_weather(spark, data_dir))
