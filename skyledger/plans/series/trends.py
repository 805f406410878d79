"""Time series metrics that compare each observation with preceding or following observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR, in_period
from skyledger.jobs import job
from skyledger.observations import DEFAULT_AS_OF, is_identified, measurement_series
from skyledger.operators.joins import lookup_join
from skyledger.operators.windows import (
    with_asof_row,
    with_next_row,
    with_trailing_stats,
)
from skyledger.schema import (
    COUNTRY,
    EPOCH,
    OBSERVATION_KEY,
    PLACE_KEY,
    PM25,
    PRESSURE,
    CONDITION_TEXT,
    TEMP,
)
from skyledger.sources.datasets import read_weather
from skyledger.workspace import materialize


def time_weighted_temperature(
    weather: DataFrame, as_of: int, lookback: int = DAY, max_gap: int = 2 * HOUR
) -> DataFrame:
    """Compute each place's time-weighted mean temperature, then average the results by country.

    The window covers the ``lookback`` seconds before ``as_of``. Each observation is carried forward until the next
    one, for at most ``max_gap`` seconds, so polling frequency does not bias the result.
    """
    start = as_of - lookback
    series = measurement_series(
        weather.filter(in_period(EPOCH, start - max_gap, as_of)), TEMP, "temp_c"
    )
    valid_until = F.least(F.col(f"next.{EPOCH}"), F.col(EPOCH) + max_gap, F.lit(as_of))
    return (
        with_next_row(series, PLACE_KEY, EPOCH, [], within=max_gap)
        .withColumn("seconds", valid_until - F.greatest(EPOCH, F.lit(start)))
        .filter(F.col("seconds") > 0)
        .groupBy(*PLACE_KEY)
        .agg(
            F.sum("seconds").alias("seconds"),
            F.sum(F.col("temp_c") * F.col("seconds")).alias("degree_seconds"),
        )
        .groupBy(COUNTRY)
        .agg(
            F.count("*").alias("place_count"),
            F.sum("seconds").alias("covered_seconds"),
            F.avg(F.col("degree_seconds") / F.col("seconds")).alias("avg_temp_c"),
        )
    )


def trailing_pm25(weather: DataFrame) -> DataFrame:
    """Return each PM2.5 observation with its trailing 24-hour mean and maximum."""
    series = measurement_series(weather.filter(F.col(PM25) >= 0), PM25, "pm2_5")
    return with_trailing_stats(series, PLACE_KEY, EPOCH, "pm2_5", DAY).selectExpr(
        *series.columns,
        "trailing.count AS window_count",
        "trailing.mean AS avg_pm2_5_24h",
        "trailing.peak AS max_pm2_5_24h",
    )


def find_pressure_drops(
    weather: DataFrame,
    min_drop_mb: float = 6,
    lookback: int = 3 * HOUR,
    tolerance: int = HOUR,
) -> DataFrame:
    """Return observations whose pressure is at least ``min_drop_mb`` below its value ``lookback`` seconds earlier.

    The as-of lookup accepts an observation up to ``tolerance`` seconds older than that.
    """
    series = measurement_series(
        weather.filter(F.col(PRESSURE) > 0), PRESSURE, "pressure_mb"
    )
    deltas = with_asof_row(
        series, PLACE_KEY, EPOCH, ["pressure_mb"], lookback, lookback + tolerance
    ).selectExpr(
        *series.columns,
        f"earlier.{EPOCH} AS earlier_epoch",
        "earlier.pressure_mb - pressure_mb AS fall_mb",
    )
    return deltas.filter(F.col("fall_mb") >= min_drop_mb)


def count_condition_transitions(
    weather: DataFrame, max_gap: int = 2 * HOUR
) -> DataFrame:
    """Compute transition counts and probabilities between consecutive weather conditions at the same place."""
    valid_df = weather.filter(is_identified() & (F.trim(CONDITION_TEXT) != ""))
    conditions = valid_df.groupBy(*OBSERVATION_KEY).agg(
        F.min(F.lower(F.trim(CONDITION_TEXT))).alias("sky")
    )
    transitions = materialize(
        with_next_row(conditions, PLACE_KEY, EPOCH, ["sky"], within=max_gap)
        .filter(F.col("next").isNotNull())
        .groupBy(F.col("sky").alias("from_sky"), F.col("next.sky").alias("to_sky"))
        .agg(F.count("*").alias("transition_count"))
    )
    totals = transitions.groupBy("from_sky").agg(
        F.sum("transition_count").alias("total")
    )
    return lookup_join(
        transitions, totals, ["from_sky"], spread_by=["to_sky"]
    ).selectExpr(*transitions.columns, "transition_count / total AS probability")


def resample_temperature(weather: DataFrame, max_gap: int = 3 * HOUR) -> DataFrame:
    """Resample each place's temperature hourly, linearly interpolating gaps of up to ``max_gap`` seconds."""
    intervals = with_next_row(
        measurement_series(weather, TEMP, "temp_c"),
        PLACE_KEY,
        EPOCH,
        ["temp_c"],
        within=max_gap,
    )
    start, end = F.col(EPOCH), F.col(f"next.{EPOCH}")
    first_hour = F.try_add(start, F.pmod(-(start % HOUR), F.lit(HOUR)))
    last_second = F.coalesce(end - 1, start)
    hours = F.when(
        first_hour <= last_second, F.sequence(first_hour, last_second, F.lit(HOUR))
    )
    is_interpolated = F.col("hour_epoch") > start
    temp_delta = (
        (F.col("next.temp_c") - F.col("temp_c"))
        * (F.col("hour_epoch") - start)
        / (end - start)
    )
    return intervals.withColumn("hour_epoch", F.explode(hours)).select(
        *PLACE_KEY,
        "hour_epoch",
        F.when(is_interpolated, F.col("temp_c") + temp_delta)
        .otherwise(F.col("temp_c"))
        .alias("temp_c"),
        is_interpolated.alias("interpolated"),
    )


@job
def time_weighted_avg_temp_24h(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the 24-hour average temperature by country, time-weighted to avoid polling frequency bias."""
    return time_weighted_temperature(read_weather(spark, data_dir), as_of)


@job
def rolling_pm25_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour PM2.5 mean and maximum for each observation."""
    return trailing_pm25(read_weather(spark, data_dir))


@job
def pressure_falls_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations whose pressure dropped by 6 mb or more in three hours."""
    return find_pressure_drops(read_weather(spark, data_dir))


@job
def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive weather conditions."""
    return count_condition_transitions(read_weather(spark, data_dir))


@job
def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular observations to an hourly series, interpolating short gaps."""
    return resample_temperature(read_weather(spark, data_dir))
