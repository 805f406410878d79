"""Impute missing readings by propagating values breadth-first from measured locations."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, in_period
from skyledger.functions.geo import is_valid_coordinate, unit_vectors, within_km
from skyledger.functions.numbers import is_valid_amount
from skyledger.jobs import job
from skyledger.observations import DEFAULT_AS_OF, is_identified
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join, union_all
from skyledger.operators.proximity import ProximitySearch
from skyledger.plans.maps.locations import SITE_KEY, with_sites
from skyledger.schema import EPOCH, PLACE_KEY, PM25
from skyledger.sources.datasets import read_table, read_weather
from skyledger.workspace import materialize

# Components up to this size run all rounds in a single task. Larger ones need a distributed iteration per round.
_POINTS_PER_TASK = 20_000
_POINTS_PER_STEP = 128

# Interval, in rounds, for compacting results into one DataFrame and pruning imputed points from the search.
_WAVES_PER_FOLD = 8


def impute_pm25(
    locations: DataFrame, weather: DataFrame, as_of: int, radius_km: float
) -> DataFrame:
    """Return each location's maximum PM2.5 over the past hour, imputing missing values from its neighbours.

    In each round, a location without a value takes the mean of its neighbours that have one. ``fill_round``
    is 0 for measured values, the round number for imputed values, and null for unreachable locations.
    """
    measured = (
        weather.filter(
            is_identified()
            & is_valid_amount(PM25)
            & in_period(EPOCH, as_of - HOUR, as_of)
        )
        .groupBy(*PLACE_KEY)
        .agg(F.max(PM25).alias("measured"))
    )
    location_readings = lookup_join(
        with_sites(locations, *PLACE_KEY), measured, PLACE_KEY, ["location_id"], "left"
    )
    location_readings = materialize(location_readings.drop(*PLACE_KEY))
    # Unmeasured locations at the same site share their neighbours, so they are imputed as one point.
    points = materialize(
        location_readings.filter(is_valid_coordinate(*SITE_KEY))
        .groupBy(*SITE_KEY, F.when(F.col("measured").isNotNull(), 0).alias("wave"))
        .agg(
            F.min("location_id").alias("point"),
            F.count("*").alias("locations"),
            F.avg("measured").alias("value"),
        )
    )
    reachable = _filter_mixed_components(points, radius_km)
    is_small = F.col("area_points") <= _POINTS_PER_TASK
    imputed_dfs = [
        materialize(_impute_components(reachable.filter(is_small), radius_km))
    ]
    for round_df in _iter_imputation_rounds(
        reachable.filter(~is_small).select(points.columns), radius_km
    ):
        imputed_dfs.append(round_df)
        if len(imputed_dfs) == _WAVES_PER_FOLD:
            imputed_dfs = [materialize(union_all(imputed_dfs))]
    return lookup_join(
        location_readings, union_all(imputed_dfs), SITE_KEY, ["location_id"], "left"
    ).selectExpr(
        "location_id",
        "coalesce(measured, value) AS pm2_5",
        "if(measured IS NULL, wave, 0) AS fill_round",
    )


def _filter_mixed_components(points: DataFrame, radius_km: float) -> DataFrame:
    """Keep the connected components with both measured and unmeasured points, adding ``component`` and its size."""
    components = connected_components(
        ProximitySearch(points, radius_km).links()
    ).withColumnRenamed("node", "point")
    labelled = materialize(points.join(components, "point"))
    component_stats = labelled.groupBy("component").agg(
        F.count("*").alias("area_points"), F.count("wave").alias("sources")
    )
    mixed_components = component_stats.filter(
        "sources BETWEEN 1 AND area_points - 1"
    ).drop("sources")
    return materialize(
        lookup_join(
            labelled,
            mixed_components,
            ["component"],
            ["point"],
            counted_in="area_points",
        )
    )


def _impute_components(points: DataFrame, radius_km: float) -> DataFrame:
    """Run all imputation rounds in memory for each component and return the imputed sites."""

    def impute_component(component: pa.Table) -> pa.Table:
        positions = unit_vectors(*(component[name].to_numpy() for name in SITE_KEY))
        weights = component["locations"].to_numpy()
        values = component["value"].fill_null(0).to_numpy().copy()
        fill_rounds = component["wave"].fill_null(-1).to_numpy().copy()
        for round_number in count(1):
            frontier = np.flatnonzero(fill_rounds == round_number - 1)
            pending = np.flatnonzero(fill_rounds < 0)
            if not len(frontier):
                sites = {name: component[name] for name in SITE_KEY}
                return pa.table(sites | {"value": values, "wave": fill_rounds}).filter(
                    fill_rounds > 0
                )
            neighbour_sums = np.zeros((2, len(pending)))
            for batch in np.array_split(
                frontier, -(-len(frontier) // _POINTS_PER_STEP)
            ):
                adjacency = within_km(positions[batch], positions[pending], radius_km)
                neighbour_sums += (
                    np.stack([values[batch] * weights[batch], weights[batch]])
                    @ adjacency
                )
            is_reached = neighbour_sums[1] > 0
            values[pending[is_reached]], fill_rounds[pending[is_reached]] = (
                np.divide(*neighbour_sums[:, is_reached]),
                round_number,
            )

    return points.groupBy("component").applyInArrow(
        impute_component, "lat double, lon double, value double, wave int"
    )


def _iter_imputation_rounds(points: DataFrame, radius_km: float) -> Iterator[DataFrame]:
    """Yield the points imputed in each round, stopping at the first empty round.

    A point is imputed as soon as any neighbour has a value, so its mean depends only on the current frontier.
    Any already-filled neighbour of that frontier must belong to one of the last two rounds.
    """
    if points.isEmpty():
        return
    pending = points.filter(F.col("wave").isNull()).drop("wave", "value")
    covering_cells, cell_members = ProximitySearch(points, radius_km).cover(pending)
    recent_frontiers = [points.filter(F.col("wave") == 0)]
    for round_number in count(1):
        cell_totals = (
            cell_members.join(recent_frontiers[-1], "point")
            .groupBy("cell")
            .agg(
                F.sum(F.col("value") * F.col("locations")).alias("total"),
                F.sum("locations").alias("sources"),
            )
        )
        estimates = (
            lookup_join(covering_cells, cell_totals, ["cell"], ["origin"])
            .groupBy(F.col("origin").alias("point"))
            .agg((F.sum("total") / F.sum("sources")).alias("value"))
        )
        new_estimates = estimates.join(
            union_all(recent_frontiers[-2:]).select("point"), "point", "anti"
        )
        frontier = materialize(
            new_estimates.join(pending, "point").withColumn("wave", F.lit(round_number))
        )
        if frontier.isEmpty():
            return
        yield frontier
        recent_frontiers.append(frontier)
        if len(recent_frontiers) > _WAVES_PER_FOLD:
            covering_cells = materialize(
                covering_cells.join(
                    union_all(recent_frontiers).selectExpr("point AS origin"),
                    "origin",
                    "anti",
                )
            )
            recent_frontiers = [frontier]


@job
def fill_air_quality_from_neighbours(
    spark: SparkSession,
    data_dir: str,
    as_of: int = DEFAULT_AS_OF,
    radius_km: float = 10,
) -> DataFrame:
    """Impute PM2.5 from nearby measurements for locations without a recent reading."""
    locations = read_table(spark, data_dir, "poll_locations")
    return impute_pm25(locations, read_weather(spark, data_dir), as_of, radius_km)
