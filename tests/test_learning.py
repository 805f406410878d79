"""Evaluate the models on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.plans.learning.forecasts import (
    DEFAULT_CUTOFF,
    forecast_rain,
    forecast_temperature,
    forecast_temperatures,
    predict_rain,
)
from skyledger.plans.learning.particles import estimate_fine_particles, estimate_pm25
from skyledger.plans.learning.patterns import (
    cluster_climates,
    cluster_place_climates,
    find_anomalous_readings,
)
from skyledger.schema import EPOCH, FEELS_LIKE, HUMIDITY, PM25, PRECIP, TEMP
from skyledger.sources.datasets import read_weather
from tests.comparison import assert_same_rows, run_reference_query


def test_temperature_forecast_outperforms_persistence_baseline(spark, recorded_dir):
    forecast_df = forecast_temperature(spark, recorded_dir)
    expected = run_reference_query(
        recorded_dir, forecast_temperature, "hourly_temperature_outcomes"
    )
    assert_same_rows(forecast_df.drop("predicted_c"), expected)
    scored = forecast_df.toPandas().dropna(subset="actual_c")
    assert (scored.predicted_c - scored.actual_c).abs().mean() <= 0.75 * (
        scored.temp_c - scored.actual_c
    ).abs().mean()


def test_rain_forecast_meets_auc_threshold(spark, recorded_dir):
    forecast_df = predict_rain(spark, recorded_dir)
    expected = run_reference_query(recorded_dir, predict_rain, "hourly_rain_outcomes")
    assert_same_rows(forecast_df.drop("rain_probability"), expected)
    wet, dry = (
        forecast_df.where(cond).toPandas().rain_probability.to_numpy()
        for cond in ("wet_later", "!wet_later")
    )
    assert (wet[:, None] > dry).mean() >= 0.78


def test_pm25_estimate_outperforms_mean_baseline(spark, recorded_dir):
    estimates_df = estimate_pm25(spark, recorded_dir)
    measured = run_reference_query(
        recorded_dir, estimate_pm25, "measured_fine_particles"
    )
    assert_same_rows(
        estimates_df.drop("estimated_pm2_5"),
        [row for row in measured if row[3] >= DEFAULT_CUTOFF],
    )
    scored = estimates_df.toPandas()
    assert scored.measured_pm2_5.isna().any() and (scored.estimated_pm2_5 >= 0).all()
    train_mean = np.mean(
        [
            value
            for *_, epoch, value in measured
            if epoch < DEFAULT_CUTOFF and value is not None
        ]
    )
    mae = (scored.estimated_pm2_5 - scored.measured_pm2_5).abs().mean()
    assert mae <= 0.4 * (scored.measured_pm2_5 - train_mean).abs().mean()


@pytest.mark.parametrize("forecast", [forecast_temperatures, forecast_rain])
def test_forecast_has_no_future_data_leakage(spark, awkward_dir, forecast):
    weather_df = read_weather(spark, awkward_dir)
    end_epoch = DEFAULT_CUTOFF + 3600
    with_future = [row[:6] for row in forecast(weather_df, DEFAULT_CUTOFF).collect()]
    past_only = [
        row[:6]
        for row in forecast(
            weather_df.where(F.col(EPOCH) < end_epoch), DEFAULT_CUTOFF
        ).collect()
    ]
    assert past_only and np.isfinite([row[5] for row in with_future]).all()
    assert_same_rows(past_only, [row for row in with_future if row[3] < end_epoch])


def test_pm25_estimate_has_no_target_leakage(spark, awkward_dir):
    weather_df = read_weather(spark, awkward_dir)
    leakage_columns = (
        PM25,
        "current_air_quality_us_epa_index",
        "current_air_quality_gb_defra_index",
    )
    masks = {
        name: F.when(F.col(EPOCH) < DEFAULT_CUTOFF, F.col(name))
        for name in leakage_columns
    }
    full, masked = (
        estimate_fine_particles(df, DEFAULT_CUTOFF)
        for df in (weather_df, weather_df.withColumns(masks))
    )
    assert_same_rows(full.drop("measured_pm2_5"), masked.drop("measured_pm2_5"))
    assert np.isfinite(full.toPandas().estimated_pm2_5).all()


def test_temperature_forecast_falls_back_to_persistence_without_training_data(
    spark, awkward_dir
):
    forecast = forecast_temperatures(
        read_weather(spark, awkward_dir), cutoff=-(10**9)
    ).toPandas()
    assert len(forecast) and (forecast.predicted_c == forecast.temp_c).all()


def test_rain_probability_is_near_zero_without_positive_labels(spark, awkward_dir):
    dry_df = read_weather(spark, awkward_dir).withColumn(PRECIP, F.lit(0.0))
    assert (
        forecast_rain(dry_df, DEFAULT_CUTOFF)
        .toPandas()
        .rain_probability.between(0, 0.01)
        .all()
    )


def test_clustering_assigns_locations_to_nearest_centroid(spark, recorded_dir):
    clustered_df = cluster_place_climates(spark, recorded_dir)
    expected = run_reference_query(
        recorded_dir, cluster_place_climates, "place_climate_means"
    )
    assert_same_rows(clustered_df.drop("cluster_id"), expected)
    locations = clustered_df.toPandas()
    features = locations.filter(like="avg_").apply(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = features.groupby(locations.cluster_id).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (sq_distances.argmin(axis=1) == locations.cluster_id).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(locations)), locations.cluster_id].sum()
        <= 0.7 * (features**2).to_numpy().sum()
    )


def test_single_location_forms_one_cluster(spark, awkward_dir):
    single_location_df = read_weather(spark, awkward_dir).where(
        "location_name = 'Pole'"
    )
    assert [
        row.cluster_id for row in cluster_climates(single_location_df).collect()
    ] == [0]


@pytest.mark.parametrize(
    ("column", "value"), [(HUMIDITY, "50"), (FEELS_LIKE, f"{TEMP} * 0.3 - 1")]
)
def test_finds_no_anomalies_when_covariance_is_singular(
    spark, awkward_dir, column, value
):
    assert find_anomalous_readings(
        read_weather(spark, awkward_dir).withColumn(column, F.expr(value))
    ).isEmpty()
