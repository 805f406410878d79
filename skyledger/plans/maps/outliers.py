"""Detect hourly temperatures that deviate sharply from the median of neighbouring locations.

Computing an exact median per location and hour is expensive, and few readings are outliers. A coarse
histogram prefilter with no false negatives reduces the candidate set first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR
from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.numbers import clamp, floor_to, is_finite
from skyledger.jobs import job
from skyledger.observations import is_identified
from skyledger.operators.joins import lookup_join
from skyledger.operators.nearby_medians import nearby_medians
from skyledger.operators.proximity import ProximitySearch
from skyledger.plans.maps.locations import SITE_KEY, with_sites
from skyledger.schema import EPOCH, NAME, PLACE_KEY, TEMP
from skyledger.sources.datasets import read_table, read_weather
from skyledger.workspace import materialize

# A station is a distinct (place, site) pair. It may appear in the poll list multiple times.
_STATION_KEY = (*PLACE_KEY, *SITE_KEY)

# The prefilter uses one-degree buckets and clamps temperatures to plus or minus this bound.
_EXTREME_C = 100


def find_local_outliers(
    locations: DataFrame,
    weather: DataFrame,
    radius_km: float = 25,
    threshold_c: float = 10,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return hourly temperatures that differ from the location's neighbour median by more than ``threshold_c``.

    Neighbours are poll locations of other places within the radius that have a temperature for the same hour.
    """
    valid_locations = with_sites(locations, *PLACE_KEY).filter(
        F.col(NAME).isNotNull() & is_valid_coordinate(*SITE_KEY)
    )
    stations = materialize(
        valid_locations.groupBy(*_STATION_KEY).agg(
            F.min("location_id").alias("point"), F.count("*").alias("listings")
        )
    )
    search = ProximitySearch(stations, radius_km)
    readings = materialize(_hourly_readings(stations, weather))
    candidates = materialize(
        _find_outlier_candidates(readings, search, threshold_c, min_neighbours)
    )
    weighted = readings.withColumnsRenamed({"temp_c": "value", "listings": "weight"})
    outliers = (
        nearby_medians(candidates, weighted, search, "hour_epoch")
        .withColumnRenamed("median", "neighbour_median_c")
        .join(candidates.drop(*SITE_KEY), ["point", "hour_epoch"])
        .filter(F.col("neighbour_count") >= min_neighbours)
        .filter(F.abs(F.col("temp_c") - F.col("neighbour_median_c")) > threshold_c)
    )
    return lookup_join(
        valid_locations, outliers.join(stations, "point"), _STATION_KEY, ["location_id"]
    ).select(
        "location_id", "hour_epoch", "temp_c", "neighbour_count", "neighbour_median_c"
    )


def _hourly_readings(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each station's hourly maximum temperature, with its place's id (``owner``) and total listing count."""
    hourly = (
        weather.filter(is_identified() & is_finite(TEMP))
        .groupBy(*PLACE_KEY, floor_to(EPOCH, HOUR).alias("hour_epoch"))
        .agg(F.max(TEMP).alias("temp_c"))
    )
    places = stations.groupBy(*PLACE_KEY).agg(
        F.sum("listings").alias("place_listings"), F.min("point").alias("owner")
    )
    return lookup_join(
        lookup_join(stations, places, PLACE_KEY, ["point"]),
        hourly,
        PLACE_KEY,
        ["point"],
    ).drop(*PLACE_KEY)


def _find_outlier_candidates(
    readings: DataFrame,
    search: ProximitySearch,
    threshold_c: float,
    min_neighbours: int,
) -> DataFrame:
    """Return readings where at least half the neighbours could differ by more than the threshold in one direction.

    The surrounding districts give an upper bound on the number of deviating neighbours. Listings of other
    places in the reading's own clique give a lower bound on its total neighbour count.
    """

    def temp_bucket(temp_c: Column) -> Column:
        return F.floor(clamp(temp_c, -_EXTREME_C, _EXTREME_C))

    def sum_listings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("nearby_listings")))

    bucketed = search.with_areas(readings).withColumn(
        "degree", temp_bucket(F.col("temp_c"))
    )
    bucket_key = ["clique", "hour_epoch", "degree"]
    histogram = materialize(
        bucketed.groupBy("district", *bucket_key)
        .agg(
            F.sum("listings").alias("listings"),
            F.min("temp_c").alias("low"),
            F.max("temp_c").alias("high"),
        )
        .withColumn(
            "in_clique",
            F.sum("listings").over(Window.partitionBy("clique", "hour_epoch")),
        )
    )
    nearby_histogram = (
        histogram.join(search.adjoining_districts(), "district")
        .groupBy(
            F.col("adjoining").alias("district"),
            "hour_epoch",
            F.col("degree").alias("nearby_degree"),
        )
        .agg(F.sum("listings").alias("nearby_listings"))
    )
    is_colder = F.col("nearby_degree") <= temp_bucket(F.col("high") - threshold_c)
    is_warmer = F.col("nearby_degree") >= temp_bucket(F.col("low") + threshold_c)
    candidate_buckets = (
        histogram.join(nearby_histogram, ["district", "hour_epoch"])
        .filter(is_colder | is_warmer)
        .groupBy(*bucket_key, "in_clique")
        .agg(
            F.greatest(sum_listings_if(is_colder), sum_listings_if(is_warmer)).alias(
                "distant"
            )
        )
        .filter(2 * F.col("distant") >= min_neighbours)
    )
    return (
        lookup_join(bucketed, candidate_buckets, bucket_key, ["point"])
        .filter(2 * F.col("distant") >= F.col("in_clique") - F.col("place_listings"))
        .select("point", *SITE_KEY, "owner", "hour_epoch", "temp_c")
    )


@job
def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly temperatures more than 10 degrees from the median of the locations within 25 km."""
    return find_local_outliers(
        read_table(spark, data_dir, "poll_locations"), read_weather(spark, data_dir)
    )
