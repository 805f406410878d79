"""Temperature interpolation and rain system tracking on a quarter-degree grid."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, in_period
from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km, is_valid_coordinate
from skyledger.functions.numbers import floor_to, is_finite
from skyledger.jobs import job
from skyledger.observations import DEFAULT_AS_OF
from skyledger.operators.components import connected_components
from skyledger.operators.ranking import first_row_per_key
from skyledger.schema import EPOCH, LAT, LON, PRECIP, TEMP
from skyledger.sources.datasets import read_weather
from skyledger.workspace import materialize

STEPS_PER_DEGREE = 4
_STEPS_TO_POLE = 90 * STEPS_PER_DEGREE
_LONGITUDE_STEPS = 360 * STEPS_PER_DEGREE

_CELL_KEY = ("hour", "y", "x")


def _wrap_grid_x(x: Column) -> Column:
    """Wrap a grid x index at the antimeridian, so longitude 180 maps to -180."""
    return (
        F.pmod(x + _LONGITUDE_STEPS // 2, F.lit(_LONGITUDE_STEPS))
        - _LONGITUDE_STEPS // 2
    ).cast("int")


def interpolate_temperature(
    weather: DataFrame,
    as_of: int,
    lookback_seconds: int = 2 * HOUR,
    radius_km: float = 30,
) -> DataFrame:
    """Average the latest temperatures within the radius of each grid node, weighted by inverse squared distance.

    Each site is exploded to the few nodes in range and the rows are aggregated by node, which avoids a join.
    """
    recent = weather.filter(
        is_finite(TEMP)
        & is_valid_coordinate(LAT, LON)
        & in_period(EPOCH, as_of - lookback_seconds, as_of)
    )
    sites = first_row_per_key(
        recent.select(LAT, LON, EPOCH, TEMP), [LAT, LON], [F.desc(EPOCH), F.desc(TEMP)]
    )

    angular_radius = radius_km / EARTH_RADIUS_KM
    y = F.col(LAT) * STEPS_PER_DEGREE
    x = F.col(LON) * STEPS_PER_DEGREE
    half_height = math.degrees(angular_radius) * STEPS_PER_DEGREE
    half_width = (
        F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians(LAT))))
        * STEPS_PER_DEGREE
    )
    is_near_pole = F.abs(y) + half_height > _STEPS_TO_POLE - 1
    x_indices = F.when(
        is_near_pole, F.sequence(F.lit(1), F.lit(_LONGITUDE_STEPS))
    ).otherwise(F.sequence(F.floor(x - half_width), F.ceil(x + half_width)))
    site_node_pairs = (
        sites.withColumn(
            "node_y",
            F.explode(F.sequence(F.floor(y - half_height), F.ceil(y + half_height))),
        )
        .filter(F.abs("node_y") <= _STEPS_TO_POLE)
        .withColumn("node_x", F.explode(x_indices))
        .withColumns(
            {
                "node_y": F.col("node_y").cast("int"),
                "node_x": _wrap_grid_x(F.col("node_x")),
            }
        )
        .withColumn(
            "km",
            distance_km(
                LAT,
                LON,
                F.col("node_y") / STEPS_PER_DEGREE,
                F.col("node_x") / STEPS_PER_DEGREE,
            ),
        )
        .filter(F.col("km") <= radius_km)
        .withColumn("weight", F.pow(F.greatest("km", F.lit(1.0)), -2))
    )
    return site_node_pairs.groupBy("node_y", "node_x").agg(
        F.count("*").alias("site_count"),
        (F.sum(F.col(TEMP) * F.col("weight")) / F.sum("weight")).alias("temp_c"),
    )


def find_rain_systems(weather: DataFrame, min_mm: float = 1) -> DataFrame:
    """Summarise the connected components of rainy hourly grid cells that are adjacent in space or time."""
    cells = materialize(
        weather.filter(
            F.col(EPOCH).isNotNull()
            & is_finite(PRECIP)
            & (F.col(PRECIP) >= min_mm)
            & is_valid_coordinate(LAT, LON)
        )
        .groupBy(
            floor_to(EPOCH, HOUR).alias("hour"),
            F.floor(F.col(LAT) * STEPS_PER_DEGREE).cast("int").alias("y"),
            _wrap_grid_x(F.floor(F.col(LON) * STEPS_PER_DEGREE)).alias("x"),
        )
        .agg(F.max(PRECIP).alias("peak_mm"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Adjacency is symmetric, so each cell only checks the 13 of its 26 neighbours that sort after it.
    forward_offsets = [
        offset
        for offset in product((-1, 0, 1), repeat=len(_CELL_KEY))
        if offset > (0, 0, 0)
    ]
    offset_array = F.array(
        *[
            F.expr("struct({} AS later, {} AS north, {} AS east)".format(*offset))
            for offset in forward_offsets
        ]
    )
    neighbours = cells.select("*", F.inline(offset_array)).select(
        F.col("node").alias("a"),
        F.try_add("hour", F.col("later") * HOUR).alias("hour"),
        (F.col("y") + F.col("north")).alias("y"),
        _wrap_grid_x(F.col("x") + F.col("east")).alias("x"),
    )
    edges = neighbours.join(cells, list(_CELL_KEY)).select(
        "a", F.col("node").alias("b")
    )
    systems = (
        cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(
            F.min(F.struct(*_CELL_KEY)).alias("first"),
            F.max("hour").alias("end_hour"),
            F.count("*").alias("cell_count"),
            F.max("peak_mm").alias("peak_mm"),
        )
    )
    return systems.selectExpr(
        *[f"first.{name} AS start_{name}" for name in _CELL_KEY],
        "end_hour",
        "cell_count",
        "peak_mm",
    )


@job
def temperature_grid(
    spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Interpolate the latest temperatures onto a quarter-degree map grid."""
    return interpolate_temperature(read_weather(spark, data_dir), as_of)


@job
def track_rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rainy grid cells across space and time into rain systems."""
    return find_rain_systems(read_weather(spark, data_dir))
