"""Three common queries: a trailing average, recent threshold exceedances and the previous day's maximum.

Each compares the raw epoch column with literals, so predicate pushdown skips files and row groups from other days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    HOUR,
    in_period,
    iana_zone_or_null,
    local_epoch,
)
from skyledger.functions.numbers import finite, floor_div, is_finite
from skyledger.jobs import job
from skyledger.observations import DEFAULT_AS_OF
from skyledger.schema import COUNTRY, EPOCH, GUST, NAME, PRECIP, REGION, TEMP, TIME_ZONE
from skyledger.sources.datasets import read_weather


def trailing_average(
    weather: DataFrame, group_by: Sequence[str], metric: str, lookback: int, as_of: int
) -> DataFrame:
    """Return each group's ``row_count`` and ``average`` of finite values in the ``lookback`` seconds before ``as_of``.

    Rows are not deduplicated, so places that are polled more often carry more weight.
    """
    recent_df = weather.filter(in_period(EPOCH, as_of - lookback, as_of))
    return recent_df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"), F.avg(finite(metric)).alias("average")
    )


def find_threshold_exceedances(
    weather: DataFrame,
    group_by: Sequence[str],
    metric: str,
    threshold: float,
    lookback: int,
    as_of: int,
) -> DataFrame:
    """Return the ``peak`` of each group that exceeded ``threshold`` in the ``lookback`` seconds before ``as_of``.

    Readings are not summed, because polling stores duplicates of the same reading.
    """
    is_exceedance = (
        in_period(EPOCH, as_of - lookback, as_of)
        & is_finite(metric)
        & (F.col(metric) > threshold)
    )
    return (
        weather.filter(is_exceedance)
        .groupBy(*group_by)
        .agg(F.max(metric).alias("peak"))
    )


def previous_day_max(
    weather: DataFrame, predicate: Column, metric: str, as_of: int
) -> DataFrame:
    """Return one ``peak`` and ``row_count`` for the calendar day before ``as_of`` in each row's time zone."""
    # The previous day falls within the last three days in every time zone, even across a DST transition.
    recent_df = weather.filter(predicate & in_period(EPOCH, as_of - 3 * DAY, as_of))
    # Pre-aggregate so the costly conversion runs once per zone and epoch. A filter would be pushed below the aggregate.
    epoch_stats = recent_df.groupBy(TIME_ZONE, EPOCH).agg(
        F.max(finite(metric)).alias("peak"), F.count("*").alias("rows")
    )
    is_yesterday = (
        floor_div(local_epoch(EPOCH, TIME_ZONE), DAY)
        == floor_div(local_epoch(F.lit(as_of), TIME_ZONE), DAY) - 1
    )
    flagged_df = epoch_stats.withColumn(
        TIME_ZONE, iana_zone_or_null(TIME_ZONE)
    ).withColumn("yesterday", is_yesterday)
    return flagged_df.selectExpr(
        "max(peak) FILTER (WHERE yesterday) AS peak",
        "coalesce(sum(rows) FILTER (WHERE yesterday), 0) AS row_count",
    )


def average_temperature_by_country(weather: DataFrame, as_of: int) -> DataFrame:
    """Return each country's average temperature over the 24 hours before ``as_of``."""
    return trailing_average(weather, [COUNTRY], TEMP, DAY, as_of).withColumnRenamed(
        "average", "avg_temp_c"
    )


@job
def avg_temp_by_country_24h(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the average temperature by country over the last 24 hours."""
    return average_temperature_by_country(read_weather(spark, data_dir), as_of)


@job
def heavy_rain_locations_1h(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """List the locations with rainfall above 10 mm in the past hour."""
    exceedances = find_threshold_exceedances(
        read_weather(spark, data_dir), [NAME], PRECIP, 10, HOUR, as_of
    )
    return exceedances.withColumnRenamed("peak", "max_precip_mm")


@job
def max_gust_region_yesterday(
    spark: SparkSession,
    data_dir: str,
    region: str = "California",
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Find a region's strongest gust on the previous local calendar day."""
    max_gust_df = previous_day_max(
        read_weather(spark, data_dir), F.col(REGION) == region, GUST, as_of
    )
    return max_gust_df.withColumnRenamed("peak", "max_gust_kph")
