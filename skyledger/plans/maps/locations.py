"""Nearest-neighbour search and proximity clustering for poll locations.

Locations with identical coordinates share a single search.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import is_valid_coordinate
from skyledger.jobs import job
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.operators.proximity import ProximitySearch
from skyledger.schema import LAT, LON
from skyledger.sources.datasets import read_table
from skyledger.workspace import materialize

SITE_KEY = ("lat", "lon")


def site_columns() -> dict[str, Column]:
    """Return ``lat`` and ``lon`` expressions. Longitude is normalized to 0 at the poles, so each is one site."""
    is_pole = is_valid_coordinate(LAT, LON) & (F.abs(LAT) == 90)
    return {"lat": F.col(LAT), "lon": F.when(is_pole, 0.0).otherwise(F.col(LON))}


def with_sites(locations: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``location_id``, the ``site_columns`` and any extra columns."""
    return locations.withColumns(site_columns()).select(
        "location_id", *SITE_KEY, *extra_columns
    )


def find_nearest(locations: DataFrame, count: int, radius_km: float) -> DataFrame:
    """Return up to ``count`` neighbours within the radius of each location, ranked by distance, then by id."""
    valid_locations = with_sites(locations).filter(is_valid_coordinate(*SITE_KEY))
    # Fetch one extra candidate to allow for the self-match. No site can contribute more than this limit.
    candidate_limit = count + 1
    rank_in_site = F.row_number().over(
        Window.partitionBy(*SITE_KEY).orderBy("location_id")
    )
    candidates = materialize(
        valid_locations.withColumn("turn", rank_in_site)
        .filter(F.col("turn") <= candidate_limit)
        .withColumnRenamed("location_id", "point")
    )
    nearest = (
        ProximitySearch(candidates, radius_km)
        .nearest(candidates.filter(F.col("turn") == 1), candidate_limit)
        .groupBy(
            "origin", F.col("origin_lat").alias("lat"), F.col("origin_lon").alias("lon")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_km", "point"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter(
            "nearest", lambda candidate: candidate["point"] != F.col("location_id")
        ),
        1,
        count,
    )
    return (
        lookup_join(valid_locations, nearest, SITE_KEY, ["location_id"])
        .select("location_id", F.posexplode(neighbours).alias("position", "found"))
        .selectExpr(
            "location_id",
            "position + 1 AS neighbour_rank",
            "found.point AS neighbour_id",
            "found.distance_km",
        )
    )


def group_by_proximity(locations: DataFrame, radius_km: float) -> DataFrame:
    """Cluster locations transitively by linking pairs within the radius. Each group is labelled by its lowest id."""
    location_sites = with_sites(locations)
    sites = materialize(
        location_sites.filter(is_valid_coordinate(*SITE_KEY))
        .groupBy(*SITE_KEY)
        .agg(F.min("location_id").alias("point"), F.count("*").alias("locations"))
    )
    components = connected_components(
        ProximitySearch(sites, radius_km).links()
    ).withColumnRenamed("node", "point")
    labelled = materialize(sites.join(components, "point"))
    groups = labelled.groupBy("component").agg(
        F.min("point").alias("lowest"), F.sum("locations").alias("size")
    )
    grouped_sites = lookup_join(labelled, groups, ["component"], ["point"])
    return lookup_join(
        location_sites, grouped_sites, SITE_KEY, ["location_id"], "left"
    ).selectExpr(
        "location_id",
        "coalesce(lowest, location_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


@job
def nearest_locations(
    spark: SparkSession, data_dir: str, count: int = 3, radius_km: float = 50
) -> DataFrame:
    """Find the nearest fallback locations for each poll location, up to three by default."""
    return find_nearest(read_table(spark, data_dir, "poll_locations"), count, radius_km)


@job
def group_nearby_locations(
    spark: SparkSession, data_dir: str, radius_km: float = 10
) -> DataFrame:
    """Cluster poll locations in the same urban area to identify redundancy in the poll list."""
    return group_by_proximity(read_table(spark, data_dir, "poll_locations"), radius_km)
