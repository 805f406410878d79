"""Impute PM2.5 readings from other pollutants and weather measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import amount_or_null, clamp, finite, is_valid_amount
from skyledger.jobs import job
from skyledger.observations import observations
from skyledger.plans.learning.forecasts import DEFAULT_CUTOFF
from skyledger.plans.learning.linear import fit_linear_regression
from skyledger.schema import EPOCH, HUMIDITY, PLACE_KEY, PM25, POLLUTANTS, WIND
from skyledger.sources.datasets import read_weather
from skyledger.workspace import materialize

# Upper limit of any sensor's range, in micrograms per cubic metre.
_MAX_CONCENTRATION = 50_000


def estimate_fine_particles(weather: DataFrame, cutoff: int) -> DataFrame:
    """Estimate PM2.5 for each observation with a valid PM10 reading from ``cutoff`` on, training on earlier ones.

    The air quality indexes are excluded because they are derived from PM2.5 and would leak the label.
    """
    features = {
        name: clamp(amount_or_null(column), 0, _MAX_CONCENTRATION)
        for name, column in POLLUTANTS.items()
        if column != PM25
    }
    features |= {
        "humidity": clamp(HUMIDITY, 0, 100),
        "wind": clamp(finite(WIND), 0, 200),
    }
    examples = materialize(
        observations(
            weather.filter(is_valid_amount(POLLUTANTS["pm10"])),
            measured_pm2_5=amount_or_null(PM25),
            **features,
        )
    )
    label = clamp("measured_pm2_5", 0, _MAX_CONCENTRATION)
    prediction = fit_linear_regression(
        examples.filter(F.col(EPOCH) < cutoff), list(features), label
    )
    return examples.filter(F.col(EPOCH) >= cutoff).select(
        *PLACE_KEY,
        EPOCH,
        "measured_pm2_5",
        F.greatest(prediction, F.lit(0.0)).alias("estimated_pm2_5"),
    )


@job
def estimate_pm25(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a model to impute missing PM2.5 readings from other pollutants and weather measurements."""
    return estimate_fine_particles(read_weather(spark, data_dir), cutoff)
