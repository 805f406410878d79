"""Row-level validation of value plausibility, unit consistency and local times."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    format_epoch,
    is_iana_zone,
    iana_zone_or_null,
    local_epoch,
)
from skyledger.functions.numbers import finite
from skyledger.functions.text import true_condition_names
from skyledger.jobs import job
from skyledger.observations import is_identified
from skyledger.schema import (
    EPOCH,
    GUST,
    HUMIDITY,
    PLACE_KEY,
    POLLUTANTS,
    PRESSURE,
    TIMESTAMP_COLUMN,
    TEMP,
    WIND,
    WIND_DEGREE,
    TIME_ZONE,
)
from skyledger.sources.datasets import read_weather
from skyledger.sources.tables import store
from skyledger.workspace import resolve_output_folder


class UnitPair(NamedTuple):
    """A measure's metric and imperial column suffixes, conversion function and rounding tolerance."""

    metric: str
    imperial: str
    convert: Callable[[Column], Column]
    tolerance: float


_KM_PER_MILE = 1.609344
_TEMPERATURE_UNITS = UnitPair("c", "f", lambda celsius: celsius * 1.8 + 32, 0.25)
_SPEED_UNITS = UnitPair("kph", "mph", lambda kph: kph / _KM_PER_MILE, 0.25)

UNIT_PAIRS = {
    **dict.fromkeys(
        ("temp", "feelslike", "windchill", "heatindex", "dewpoint"), _TEMPERATURE_UNITS
    ),
    **dict.fromkeys(("wind", "gust"), _SPEED_UNITS),
    "vis": UnitPair("km", "miles", lambda km: km / _KM_PER_MILE, 1),
    "pressure": UnitPair("mb", "in", lambda mb: mb / 33.8639, 0.025),
    "precip": UnitPair("mm", "in", lambda mm: mm / 25.4, 0.025),
}

_LOCAL_TIME = "current_last_updated"


def broken_rules() -> Column:
    """Return the comma-separated names of the plausibility rules a row violates. Missing measurements pass."""
    return true_condition_names(
        {
            "direction": ~F.col(WIND_DEGREE).between(0, 360),
            "gust": finite(GUST) < finite(WIND),
            "humidity": ~F.col(HUMIDITY).between(0, 100),
            "identity": ~is_identified(),
            "pollutant": F.least(*map(finite, POLLUTANTS.values())) < 0,
            "pressure": ~finite(PRESSURE).between(850, 1100),
            "temperature": ~finite(TEMP).between(-90, 60),
        }
    )


def judge_plausibility(weather: DataFrame) -> DataFrame:
    """Add ``broken_rules`` and ``outcome``, which is ``clean`` if all rules pass and ``quarantine`` otherwise."""
    outcome = F.when(F.col("broken_rules") == "", "clean").otherwise("quarantine")
    return weather.withColumn("broken_rules", broken_rules()).withColumn(
        "outcome", outcome
    )


def compare_unit_pairs(weather: DataFrame) -> DataFrame:
    """Return the mismatch count and maximum error between each measure's metric and imperial columns."""
    errors, summaries = [], []
    for measure, unit_pair in UNIT_PAIRS.items():
        metric, imperial = (
            finite(f"current_{measure}_{unit}")
            for unit in (unit_pair.metric, unit_pair.imperial)
        )
        errors.append(F.abs(imperial - unit_pair.convert(metric)).alias(measure))
        summaries.append(
            F.struct(
                F.lit(measure).alias("measure"),
                F.count(measure).alias("compared_rows"),
                F.count_if(F.col(measure) > unit_pair.tolerance).alias(
                    "mismatched_rows"
                ),
                F.max(measure).alias("max_error"),
            )
        )
    return (
        weather.select(*errors)
        .agg(F.array(*summaries).alias("findings"))
        .select(F.inline("findings"))
    )


def compare_local_times(weather: DataFrame) -> DataFrame:
    """Count rows per time zone whose local time string does not match the epoch converted to that zone."""
    reported_times = (
        weather.dropna(subset=[EPOCH, _LOCAL_TIME])
        .groupBy(TIME_ZONE, EPOCH, _LOCAL_TIME)
        .count()
    )
    expected = format_epoch(
        local_epoch(EPOCH, iana_zone_or_null(TIME_ZONE)), seconds=False
    )
    flagged = reported_times.withColumn("wrong", F.col(_LOCAL_TIME) != expected)
    zone_stats = flagged.groupBy(TIME_ZONE).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.col("count") * F.col("wrong").cast("int")).alias("mismatched_rows"),
        F.min(F.when(F.col("wrong"), F.col(EPOCH))).alias("first_mismatch_epoch"),
    )
    return zone_stats.select(
        TIME_ZONE,
        is_iana_zone(TIME_ZONE).eqNullSafe(True).alias("zone_known"),
        *zone_stats.columns[1:],
    )


@job
def validate_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the table into clean and quarantined rows, and return the latter with their rule violations.

    Both are ``outcome`` partitions of the same load, so they need only one scan and are committed atomically.
    """
    validated = judge_plausibility(read_weather(spark, data_dir))
    stored = store(
        validated, f"{resolve_output_folder(spark, output_dir)}/table", "outcome"
    )
    return stored.filter(F.col("outcome") == "quarantine").select(
        *PLACE_KEY, EPOCH, TIMESTAMP_COLUMN, "broken_rules"
    )


@job
def unit_twin_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each metric column is consistent with the corresponding imperial column."""
    return compare_unit_pairs(read_weather(spark, data_dir))


@job
def local_time_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate local times against epoch and time zone to detect missed DST transitions and unknown zones."""
    return compare_local_times(read_weather(spark, data_dir))
