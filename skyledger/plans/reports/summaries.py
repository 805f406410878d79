"""Summaries by place, day and country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import epoch_date, epoch_hour, is_iana_zone, local_epoch
from skyledger.functions.numbers import finite, is_valid_amount, is_finite
from skyledger.jobs import job
from skyledger.observations import is_identified, obs_date, observations
from skyledger.operators.joins import join_on, union_all
from skyledger.operators.ranking import medians
from skyledger.schema import (
    COUNTRY,
    EPOCH,
    GUST,
    NAME,
    PLACE_KEY,
    PRECIP,
    REGION,
    TEMP,
    WIND,
    WIND_DEGREE,
    TIME_ZONE,
)
from skyledger.sources.datasets import read_weather
from skyledger.sources.tables import VersionedTable
from skyledger.workspace import materialize, resolve_output_folder

_COMPASS_SECTORS = 16
_WIND_BAND_KPH = 10
_TOP_WIND_BAND_KPH = 30
_AIR_QUALITY_BANDS = range(1, 7)


def summarize_local_days(weather: DataFrame) -> DataFrame:
    """Aggregate temperature range and mean, maximum gust and maximum precipitation by place and local date."""
    readings = observations(
        weather.filter(is_iana_zone(TIME_ZONE)),
        epoch_date(local_epoch(EPOCH, TIME_ZONE)).alias("local_date"),
        temp_c=finite(TEMP),
        gust_kph=finite(GUST),
        precip_mm=finite(PRECIP),
    )
    return readings.groupBy(*PLACE_KEY, "local_date").agg(
        F.count("*").alias("observation_count"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.max("gust_kph").alias("max_gust_kph"),
        F.max("precip_mm").alias("max_precip_mm"),
    )


def roll_up_geography(weather: DataFrame) -> DataFrame:
    """Roll up all rows by place, region and country, with a grand total. ``geo_level`` identifies the level."""
    geo_level = (
        F.when(F.grouping(COUNTRY) == 1, "all")
        .when(F.grouping(REGION) == 1, "country")
        .when(F.grouping(NAME) == 1, "region")
        .otherwise("place")
    )
    # Pre-aggregate duplicate polls to shrink the input to the rollup, which expands each row once per level.
    partial_aggs = weather.groupBy(*PLACE_KEY, EPOCH).agg(
        F.count("*").alias("rows"),
        F.sum(finite(TEMP)).alias("temp_total"),
        F.count(finite(TEMP)).alias("temp_count"),
        F.max(finite(GUST)).alias("gust"),
    )
    # A zero-count placeholder row ensures a grand total even when the input is empty.
    placeholder = weather.sparkSession.range(1, numPartitions=1).toDF("rows")
    rollup = union_all([partial_aggs, placeholder]).rollup(COUNTRY, REGION, NAME)
    totals = rollup.agg(
        geo_level.alias("geo_level"),
        F.sum("rows").alias("row_count"),
        F.count_distinct(EPOCH).alias("epoch_count"),
        F.try_divide(F.sum("temp_total"), F.sum("temp_count")).alias("avg_temp_c"),
        F.max("gust").alias("max_gust_kph"),
    )
    return totals.filter("row_count > 0 OR geo_level = 'all'").select(
        "geo_level", *totals.drop("geo_level").columns
    )


def count_winds(weather: DataFrame) -> DataFrame:
    """Count each country's distinct wind readings by compass sector (0 is north) and speed band."""
    is_valid = (
        is_identified() & F.col(WIND_DEGREE).between(0, 360) & is_valid_amount(WIND)
    )
    readings = (
        weather.filter(is_valid).select(*PLACE_KEY, EPOCH, WIND_DEGREE, WIND).distinct()
    )
    sector_width = 360 / _COMPASS_SECTORS
    sector = (
        F.floor((F.col(WIND_DEGREE) + sector_width / 2) / sector_width)
        % _COMPASS_SECTORS
    )
    band = (
        F.floor(F.least(WIND, F.lit(_TOP_WIND_BAND_KPH)) / _WIND_BAND_KPH)
        * _WIND_BAND_KPH
    )
    return (
        readings.groupBy(
            COUNTRY,
            sector.cast("int").alias("sector"),
            band.cast("int").alias("band_kph"),
        )
        .agg(F.count("*").alias("reading_count"))
        .withColumn(
            "share",
            F.col("reading_count")
            / F.sum("reading_count").over(Window.partitionBy(COUNTRY)),
        )
    )


def count_air_quality_bands(weather: DataFrame) -> DataFrame:
    """Count observations in each US EPA air quality band by country and UTC day."""
    epa_index = F.col("current_air_quality_us_epa_index")
    readings = observations(
        weather, band=F.when(epa_index.isin(*_AIR_QUALITY_BANDS), epa_index)
    )
    return readings.groupBy(COUNTRY, obs_date()).agg(
        *[
            F.count_if(F.col("band") == band).alias(f"band_{band}")
            for band in _AIR_QUALITY_BANDS
        ],
        F.count_if(F.col("band").isNull()).alias("no_band"),
    )


def profile_local_hours(weather: DataFrame) -> DataFrame:
    """Compute the mean and exact median temperature by country and local hour of day."""
    valid_df = weather.filter(is_finite(TEMP) & is_iana_zone(TIME_ZONE))
    readings = observations(
        valid_df,
        epoch_hour(local_epoch(EPOCH, TIME_ZONE)).alias("local_hour"),
        temp_c=TEMP,
    )
    keys = [COUNTRY, "local_hour"]
    histogram = materialize(
        readings.groupBy(*keys, "temp_c").agg(F.count("*").alias("seen"))
    )
    mean_df = histogram.groupBy(*keys).agg(
        F.sum("seen").alias("observation_count"),
        (F.sum(F.col("temp_c") * F.col("seen")) / F.sum("seen")).alias("avg_temp_c"),
    )
    median_df = medians(histogram, keys, "temp_c", "seen").select(
        *keys, F.col("median").alias("median_temp_c")
    )
    return join_on(mean_df, median_df, keys)


@job
def daily_local_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each place's daily summary by local date. A rerun overwrites the dates it covers."""
    daily_df = summarize_local_days(read_weather(spark, data_dir))
    table = VersionedTable(spark, f"{resolve_output_folder(spark, output_dir)}/table")
    if table.exists():
        daily_df = materialize(daily_df)
        daily_df = daily_df.unionByName(
            join_on(
                table.read(),
                daily_df.select("local_date").distinct(),
                ["local_date"],
                "anti",
            )
        )
    table.create_if_absent(daily_df.schema, "local_date").replace(
        lambda _: daily_df.hint("rebalance", "local_date")
    )
    return table.read()


@job
def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the table by place, region, country and overall in one result."""
    return roll_up_geography(read_weather(spark, data_dir))


@job
def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's wind readings by compass sector and speed band."""
    return count_winds(read_weather(spark, data_dir))


@job
def air_quality_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's daily observations by air quality band."""
    return count_air_quality_bands(read_weather(spark, data_dir))


@job
def diurnal_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each country's daily temperature cycle by local hour."""
    return profile_local_hours(read_weather(spark, data_dir))
