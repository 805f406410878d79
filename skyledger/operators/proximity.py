"""Exact geospatial neighbour searches that avoid all-pairs comparisons in dense areas.

Points are rows with a unique bigint ``point``, ``lat`` and ``lon``. They are indexed in cubic grid cells twice as
wide as the search radius, so a search starts from eight cells. A cell's bounding box often shows that it is entirely
inside or outside the radius. Of the remaining cells, sparse ones are compared point by point and dense ones are
subdivided. Sparse data needs only one iteration.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import cartesian_km, chord_km, distance_km
from skyledger.operators.joins import lookup_join, union_all
from skyledger.operators.sizing import repartition_for_fanout
from skyledger.workspace import materialize

POINTS_PER_LEAF = 64

_AXES = ("x", "y", "z")
_NAMED_ORIGIN = ("origin", "origin_lat", "origin_lon")
_ORIGIN = (*_NAMED_ORIGIN, *_AXES)

# Safety margin for bounding-box checks; borderline cases fall back to the great-circle distance.
_TOLERANCE_KM = 1e-9

# At this level a cell is as wide as the radius.
_DISTRICT_LEVEL = 1

# From this level on a cell's diagonal is shorter than the radius, so all its points are mutual neighbours.
_CLIQUE_LEVEL = 2


class CellCover(NamedTuple):
    """Neighbourhoods represented as cells, so aggregates can be computed once per cell and reused across origins.

    Attributes:
        reach: (``origin``, ``cell``). An origin's cells contain each point within its radius exactly once.
        members: (``cell``, ``point``).
    """

    reach: DataFrame
    members: DataFrame


class _SearchResult(NamedTuple):
    whole_cells: DataFrame
    single_points: DataFrame
    levels: list[int]


@dataclass(frozen=True)
class ProximitySearch:
    """Neighbour search within ``radius_km`` over ``points``, which is read repeatedly and should be materialized."""

    points: DataFrame
    radius_km: float
    points_per_leaf: int = POINTS_PER_LEAF

    def nearest(self, origins: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` nearest neighbours of each origin, breaking ties by lowest point id.

        The result has ``origin``, ``origin_lat``, ``origin_lon``, ``point`` and ``distance_km``.
        """

        def prune_distant_cells(pairs: DataFrame, _: int) -> DataFrame:
            upper_bound = F.min(F.when(F.col("size") >= k, F.col("farthest"))).over(
                Window.partitionBy("origin")
            )
            bounded = pairs.withColumns(
                {"bound": upper_bound + _TOLERANCE_KM, "whole": F.lit(False)}
            )
            return bounded.filter(
                F.col("bound").isNull() | (F.col("closest") <= F.col("bound"))
            )

        by_distance = Window.partitionBy("origin").orderBy("distance_km", "point")
        candidates = self._search(origins, prune_distant_cells).single_points
        return (
            candidates.withColumn("_rank", F.row_number().over(by_distance))
            .filter(f"_rank <= {k}")
            .drop("_rank")
        )

    def cover(self, origins: DataFrame) -> CellCover:
        """Return the cell cover of all points within the radius of each origin."""
        result = self._search(
            origins, lambda pairs, _: pairs.withColumn("whole", self._all_in_reach())
        )
        point_cell = _cell(-1, [F.col("point"), F.lit(0), F.lit(0)])
        reach = result.whole_cells.select("origin", "cell").union(
            result.single_points.select("origin", point_cell)
        )
        cells = F.array(point_cell, *map(self._cell_at, result.levels))
        return CellCover(
            materialize(reach),
            self._placed().select(F.explode(cells).alias("cell"), "point"),
        )

    def links(self) -> DataFrame:
        """Return edges (``a``, ``b``) with the same connected components as all pairs within the radius.

        Small cells are cliques, so the search between two of them stops at the first edge.
        """
        clique_keys = ["origin_clique", "cell_clique"]

        def prune_linked_cliques(pairs: DataFrame, level: int) -> DataFrame:
            if level < _CLIQUE_LEVEL:
                return pairs.withColumn("whole", F.lit(False))
            clique_indexes = [
                F.shiftright(f"cell.{axis}", level - _CLIQUE_LEVEL) for axis in _AXES
            ]
            pairs = pairs.withColumns(
                {
                    "whole": self._all_in_reach(),
                    "origin_clique": self._cell_at(_CLIQUE_LEVEL),
                    "cell_clique": _cell(_CLIQUE_LEVEL, clique_indexes),
                }
            )
            linked = materialize(pairs.filter("whole").dropDuplicates(clique_keys))
            return lookup_join(
                pairs, linked.select(clique_keys), clique_keys, ["origin"], "anti"
            ).unionByName(linked)

        result = self._search(self.points, prune_linked_cliques)
        clique_members = self._placed().select(
            "point", self._cell_at(_CLIQUE_LEVEL).alias("cell")
        )
        cliques = clique_members.groupBy("cell").agg(
            F.min("point").alias("first_point")
        )
        edge_dfs = [
            lookup_join(clique_members, cliques, ["cell"], ["point"]).select(
                "point", "first_point"
            ),
            result.whole_cells.select("origin", "first_point"),
            result.single_points.filter("origin < point").select("origin", "point"),
        ]
        return union_all(df.toDF("a", "b") for df in edge_dfs)

    def with_areas(self, df: DataFrame) -> DataFrame:
        """Add two grid cells, derived from ``lat`` and ``lon``, that give inner and outer neighbourhood bounds.

        Every point in a row's ``clique`` is within the radius. Every point within the radius is in the row's
        ``district`` or an adjacent one.
        """
        areas = {
            "clique": self._cell_at(_CLIQUE_LEVEL),
            "district": self._cell_at(_DISTRICT_LEVEL),
        }
        return (
            df.withColumns(cartesian_km("lat", "lon")).withColumns(areas).drop(*_AXES)
        )

    def adjoining_districts(self) -> DataFrame:
        """Pair each non-empty ``district`` with every non-empty ``adjoining`` district, including itself."""
        occupied = self.with_areas(self.points).select("district").distinct()
        expanded = occupied
        for axis in _AXES:
            expanded = expanded.withColumn(
                axis,
                F.expr(f"explode(sequence(district.{axis} - 1, district.{axis} + 1))"),
            )
        pairs = expanded.select(
            "district",
            _cell(_DISTRICT_LEVEL, list(map(F.col, _AXES))).alias("adjoining"),
        )
        return pairs.join(occupied.toDF("adjoining"), "adjoining")

    def _search(
        self, origins: DataFrame, prune_fn: Callable[[DataFrame, int], DataFrame]
    ) -> _SearchResult:
        """Search the grid top-down. ``prune_fn`` drops unneeded pairs and flags fully accepted cells as ``whole``."""
        is_partial = ~F.col("whole")
        needs_split = (
            is_partial
            & (F.col("size") > self.points_per_leaf)
            & (F.col("width") > _TOLERANCE_KM)
        )
        pairs = lookup_join(
            self._first_cubes(origins), self._cells(0), ["cell"], ["origin"]
        )
        levels, steps = [0], []
        while True:
            pruned = prune_fn(self._within_reach(pairs), levels[-1])
            step = materialize(
                pruned.select(*_ORIGIN, "cell", "size", "width", "first_point", "whole")
            )
            steps.append(step)
            max_width = step.filter(needs_split).agg(F.max("width")).first()[0]
            if max_width is None:
                break
            # Skip levels that would not split any dense cell.
            levels.append(
                max(levels[-1], int(math.log2(self._side(0) / max_width))) + 2
            )
            parents = repartition_for_fanout(
                step.filter(needs_split).select(
                    *_ORIGIN, F.col("cell").alias("parent")
                ),
                "origin",
            )
            children = self._cells(
                levels[-1], self._cell_at(levels[-2]).alias("parent")
            )
            pairs = lookup_join(parents, children, ["parent"], ["origin"]).drop(
                "parent"
            )
        visited = union_all(steps)
        return _SearchResult(
            visited.filter("whole"),
            self._compare(visited.filter(is_partial & ~needs_split), levels),
            levels,
        )

    def _first_cubes(self, origins: DataFrame) -> DataFrame:
        """Pair each origin with the top-level cells its search sphere can intersect: two along each axis."""
        radius = chord_km(self.radius_km) + _TOLERANCE_KM
        side = self._side(0)
        candidates = origins.select(
            "point", "lat", "lon", *cartesian_km("lat", "lon").values()
        ).toDF(*_ORIGIN)
        for axis in _AXES:
            index_range = F.sequence(
                F.floor((F.col(axis) - radius) / side),
                F.floor((F.col(axis) + radius) / side),
            )
            candidates = candidates.withColumn(f"cube_{axis}", F.explode(index_range))
        return candidates.select(
            *_ORIGIN, _cell(0, [F.col(f"cube_{axis}") for axis in _AXES]).alias("cell")
        )

    def _cells(self, level: int, *extra_keys: Column) -> DataFrame:
        """Return the non-empty cells at ``level`` with their point counts and bounding boxes."""
        return (
            self._placed()
            .groupBy(self._cell_at(level).alias("cell"), *extra_keys)
            .agg(
                F.count("*").alias("size"),
                F.min("point").alias("first_point"),
                F.greatest(*[F.max(axis) - F.min(axis) for axis in _AXES]).alias(
                    "width"
                ),
                *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
                *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
            )
        )

    def _within_reach(self, pairs: DataFrame) -> DataFrame:
        """Add the ``closest`` and ``farthest`` bounding-box distances, and drop cells outside the radius."""

        def euclidean_norm(axis_template: str) -> Column:
            return F.sqrt(
                F.expr(
                    " + ".join(
                        f"pow({axis_template.format(axis)}, 2)" for axis in _AXES
                    )
                )
            )

        distances = pairs.withColumns(
            {
                "closest": euclidean_norm("greatest(low_{0} - {0}, {0} - high_{0}, 0)"),
                "farthest": euclidean_norm("greatest({0} - low_{0}, high_{0} - {0})"),
            }
        )
        return distances.filter(
            F.col("closest") <= chord_km(self.radius_km) + _TOLERANCE_KM
        )

    def _all_in_reach(self) -> Column:
        return F.col("farthest") <= chord_km(self.radius_km) - _TOLERANCE_KM

    def _compare(self, leaves: DataFrame, levels: Sequence[int]) -> DataFrame:
        """Compute the distance from each origin to the points in its leaf cells, keeping those within the radius."""
        cells = F.explode(F.array(*map(self._cell_at, levels)))
        members = self._placed().select("point", "lat", "lon", cells.alias("cell"))
        pairs = lookup_join(
            leaves.select(*_NAMED_ORIGIN, "cell"), members, ["cell"], ["origin"]
        )
        distance = distance_km("origin_lat", "origin_lon", "lat", "lon").alias(
            "distance_km"
        )
        return pairs.select(*_NAMED_ORIGIN, "point", distance).filter(
            F.col("distance_km") <= self.radius_km
        )

    def _placed(self) -> DataFrame:
        return self.points.select("point", "lat", "lon").withColumns(
            cartesian_km("lat", "lon")
        )

    def _side(self, level: int) -> float:
        return 2 * (chord_km(self.radius_km) + _TOLERANCE_KM) / 2**level

    def _cell_at(self, level: int) -> Column:
        return _cell(
            level, [F.floor(F.col(axis) / self._side(level)) for axis in _AXES]
        )


def _cell(level: int, indexes: Sequence[Column]) -> Column:
    index_cols = [index.cast("long").alias(axis) for axis, index in zip(_AXES, indexes)]
    return F.struct(F.lit(level).alias("level"), *index_cols)
