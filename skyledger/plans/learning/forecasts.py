"""Short-range forecasts, trained on hours before a cutoff and scored on hours at or after it.

To avoid leakage, features use no future data, and an hour is used for training only if its label also precedes the cutoff.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR
from skyledger.functions.numbers import clamp, finite, floor_to, is_finite
from skyledger.jobs import job
from skyledger.observations import DEFAULT_AS_OF, is_identified
from skyledger.operators.windows import with_bounded_window
from skyledger.plans.learning.linear import (
    fit_logistic_regression,
    fit_linear_regression,
)
from skyledger.schema import (
    CLOUD,
    EPOCH,
    HUMIDITY,
    LON,
    PLACE_KEY,
    PRECIP,
    PRESSURE,
    TEMP,
    WIND,
)
from skyledger.sources.datasets import read_weather
from skyledger.workspace import materialize

DEFAULT_CUTOFF = DEFAULT_AS_OF - DAY

# Larger temperature differences are data errors, and are clamped so they do not distort the fit.
_MAX_TEMP_CHANGE_C = 30


def _aggregate_hourly(
    weather: DataFrame, required_column: str, **aggregates: Column
) -> DataFrame:
    valid_rows = weather.filter(is_identified() & is_finite(required_column))
    grouped = valid_rows.groupBy(*PLACE_KEY, floor_to(EPOCH, HOUR).alias("hour_epoch"))
    return grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def _at(column: str, offset_hours: int, window: WindowSpec) -> Column:
    """Return the value exactly ``offset_hours`` later (earlier if negative), or null if that hour is missing."""
    return F.max(column).over(
        window.rangeBetween(offset_hours * HOUR, offset_hours * HOUR)
    )


def _is_label_known_before(cutoff: int, horizon_hours: int) -> Column:
    return F.col("hour_epoch") <= cutoff - (horizon_hours + 1) * HOUR


def forecast_temperatures(
    weather: DataFrame, cutoff: int, horizon_hours: int = 3
) -> DataFrame:
    """Return each place's hourly temperature from ``cutoff`` on, with predicted and actual values ``horizon_hours`` later.

    The model predicts the temperature change from the solar angle, the place's daily variability, the
    recent trend and the change over the same hours on the previous two days.
    """
    if not 0 < horizon_hours <= 24:
        raise ValueError("The forecast reaches from 1 to 24 hours ahead.")
    hourly = _aggregate_hourly(
        weather,
        TEMP,
        temp_c=F.max(TEMP),
        heat_index_c=F.max(finite("current_heatindex_c")),
        lon=F.max(clamp(finite(LON), -180, 180)),
    )

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        past_day = window.rangeBetween(HOUR - DAY, 0)
        lag_hours = {1, 3, 24 - horizon_hours, 24, 48 - horizon_hours, 48}
        return {
            f"temp_{lag}h_ago": _at("temp_c", -lag, window) for lag in lag_hours
        } | {
            "daily_mean": F.avg("temp_c").over(past_day),
            "daily_swing": F.stddev_pop("temp_c").over(past_day),
            "actual_c": _at("temp_c", horizon_hours, window),
        }

    solar_angle = (
        2 * math.pi * (F.pmod("hour_epoch", F.lit(DAY)) / DAY + F.col("lon") / 360)
    )
    features = {
        "sun_sine": F.sin(solar_angle),
        "sun_cosine": F.cos(solar_angle),
        "swing_sine": F.col("daily_swing") * F.sin(solar_angle),
        "swing_cosine": F.col("daily_swing") * F.cos(solar_angle),
        "above_mean": F.expr("temp_c - daily_mean"),
        "spike": F.expr("greatest(temp_c - heat_index_c, 0)"),
        "last_hour": F.expr("temp_c - temp_1h_ago"),
        "last_three_hours": F.expr("temp_c - temp_3h_ago"),
        "yesterday": F.expr(f"temp_{24 - horizon_hours}h_ago - temp_24h_ago"),
        "two_days_ago": F.expr(f"temp_{48 - horizon_hours}h_ago - temp_48h_ago"),
    }
    windowed = materialize(
        with_bounded_window(
            hourly,
            PLACE_KEY,
            "hour_epoch",
            build_columns,
            2 * DAY,
            horizon_hours * HOUR,
        )
    )
    examples = windowed.withColumns(
        {name: _clamp_temp_change(value) for name, value in features.items()}
    )
    label = _clamp_temp_change(F.col("actual_c") - F.col("temp_c"))
    predicted_change = fit_linear_regression(
        examples.filter(_is_label_known_before(cutoff, horizon_hours)),
        list(features),
        label,
    )
    return examples.filter(F.col("hour_epoch") >= cutoff).select(
        *PLACE_KEY,
        "hour_epoch",
        "temp_c",
        (F.col("temp_c") + predicted_change).alias("predicted_c"),
        "actual_c",
    )


def _clamp_temp_change(difference: Column) -> Column:
    return clamp(difference, -_MAX_TEMP_CHANGE_C, _MAX_TEMP_CHANGE_C)


def forecast_rain(weather: DataFrame, cutoff: int, horizon_hours: int = 2) -> DataFrame:
    """Return the rain probability and actual outcome ``horizon_hours`` later, per place and hour from ``cutoff`` on.

    Features include current and recent rain, humidity, wind, and the level and trend of cloud cover and pressure.
    """
    hourly = _aggregate_hourly(
        weather,
        PRECIP,
        wet_now=F.max(PRECIP) > 0,
        intensity=F.log1p(clamp(F.max(PRECIP), 0, 500)),
        cloud=F.avg(clamp(CLOUD, 0, 100)),
        humidity=F.avg(clamp(HUMIDITY, 0, 100)),
        pressure=F.avg(
            F.when(F.col(PRESSURE).between(850, 1100), F.col(PRESSURE) - 1013)
        ),
        wind=F.avg(clamp(finite(WIND), 0, 200)),
    )

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        trends = {
            f"{name}_trend_{lag}h": F.col(name) - _at(name, -lag, window)
            for name in ("intensity", "cloud", "pressure")
            for lag in (1, 3)
        }
        return trends | {"wet_later": _at("wet_now", horizon_hours, window)}

    examples = materialize(
        with_bounded_window(
            hourly,
            PLACE_KEY,
            "hour_epoch",
            build_columns,
            3 * HOUR,
            horizon_hours * HOUR,
        )
    )
    probability = fit_logistic_regression(
        examples.filter(_is_label_known_before(cutoff, horizon_hours)),
        examples.drop(*PLACE_KEY, "hour_epoch", "wet_later").columns,
        F.col("wet_later"),
    )
    return examples.filter(F.col("hour_epoch") >= cutoff).select(
        *PLACE_KEY,
        "hour_epoch",
        "wet_now",
        probability.alias("rain_probability"),
        "wet_later",
    )


@job
def forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a model to forecast each place's temperature three hours ahead, and score it on later data."""
    return forecast_temperatures(read_weather(spark, data_dir), cutoff)


@job
def predict_rain(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a model to predict each place's rain probability two hours ahead, and score it on later data."""
    return forecast_rain(read_weather(spark, data_dir), cutoff)
