"""Exact medians of the values near given points, without creating a row per pair of points.

The values near each district are sorted and split into blocks. The first pass counts each point's neighbours per
block to locate the block containing its median, and the second pass scans only that block. A task compares one
tile of points with one block at a time, regardless of point density.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import unit_vectors, within_km
from skyledger.functions.numbers import floor_div
from skyledger.operators.proximity import ProximitySearch
from skyledger.operators.ranking import lower_middle, upper_middle
from skyledger.operators.sizing import repartition_for_fanout
from skyledger.workspace import materialize

ROWS_PER_BLOCK = 2048

_POINTS_PER_STEP = 32
_MIDDLES = {"lower": lower_middle, "upper": upper_middle}


def nearby_medians(
    queries: DataFrame, readings: DataFrame, search: ProximitySearch, period: str
) -> DataFrame:
    """Return ``neighbour_count`` and ``median`` for each query ``point`` and ``period`` that has neighbours.

    Both inputs have ``point``, ``lat``, ``lon``, ``owner`` and the bigint ``period``; readings also have a ``value``
    and an integer ``weight``. Neighbours are readings from other owners in the same period within the search radius.
    """
    area_keys = ["district", period]
    point_keys = ["point", period]
    queries = search.with_areas(queries).select(
        *area_keys, "point", "lat", "lon", "owner"
    )
    areas = (
        queries.select(area_keys)
        .distinct()
        .join(search.adjoining_districts(), "district")
    )
    nearby = (
        search.with_areas(readings)
        .withColumnRenamed("district", "adjoining")
        .join(areas, ["adjoining", period])
    )
    blocks = materialize(
        _pack_rows(
            nearby,
            area_keys,
            ["value", "point", "lat", "lon", "owner", "weight"],
            "block",
        )
    )

    def scan_blocks(points: DataFrame, keys: list[str]) -> DataFrame:
        tiles = _pack_rows(
            points, keys, [*point_keys, "lat", "lon", "owner", *_MIDDLES], "tile"
        )
        pairs = repartition_for_fanout(
            tiles.join(blocks, keys), *area_keys, "tile", "block"
        )
        return _compare(
            pairs.select("block", "tile_rows", "block_rows"), period, search.radius_km
        )

    counts = scan_blocks(
        queries.withColumns(dict.fromkeys(_MIDDLES, F.lit(0))), area_keys
    )
    point_window = Window.partitionBy(*point_keys)
    size = F.col("neighbour_count")
    offset = F.sum("found").over(point_window.orderBy("block")) - F.col("found")
    ranked = counts.withColumn("neighbour_count", F.sum("found").over(point_window))
    ranked = ranked.withColumns(
        {name: position_fn(size) - offset for name, position_fn in _MIDDLES.items()}
    )
    median_blocks = materialize(
        ranked.where("lower BETWEEN 1 AND found OR upper BETWEEN 1 AND found")
    )
    middle_values = scan_blocks(
        median_blocks.join(queries, point_keys), [*area_keys, "block"]
    ).groupBy(*point_keys)
    medians = middle_values.agg(
        (F.max("lower") / 2 + F.max("upper") / 2).alias("median")
    )
    return (
        median_blocks.select(*point_keys, "neighbour_count")
        .distinct()
        .join(medians, point_keys)
    )


def _pack_rows(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str], name: str
) -> DataFrame:
    """Sort each key's rows by ``fields`` and collect them into numbered arrays of bounded length."""
    row_index = F.row_number().over(Window.partitionBy(*keys).orderBy(*fields)) - 1
    chunks = rows.withColumn(name, floor_div(row_index, ROWS_PER_BLOCK)).groupBy(
        *keys, name
    )
    return chunks.agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(f"{name}_rows")
    )


def _compare(pairs: DataFrame, period: str, radius_km: float) -> DataFrame:
    """Return the total neighbour weight (``found``) and the values at the requested ranks, per point and block."""

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _compare_pair(*pair, period, radius_km) for pair in zip(*batch.columns)
            ]
            columns = [
                pa.array(np.concatenate(column), from_pandas=True)
                for column in zip(*results)
            ]
            yield pa.record_batch(
                columns, names=["point", period, "block", "found", *_MIDDLES]
            )

    schema = f"point bigint, {period} bigint, block bigint, found bigint, lower double, upper double"
    return pairs.mapInArrow(compare_pairs, schema)


def _compare_pair(
    block_id: pa.Scalar,
    tile_rows: pa.Scalar,
    block_rows: pa.Scalar,
    period: str,
    radius_km: float,
) -> list[np.ndarray]:
    tile = _fields_to_numpy(tile_rows.values)
    block = _fields_to_numpy(block_rows.values)
    tile_xyz = unit_vectors(tile["lat"], tile["lon"])
    block_xyz = unit_vectors(block["lat"], block["lon"])
    counts = np.zeros(len(tile_xyz), np.int64)
    middles = {name: np.full(len(tile_xyz), np.nan) for name in _MIDDLES}
    for start in range(0, len(tile_xyz), _POINTS_PER_STEP):
        chunk = slice(start, start + _POINTS_PER_STEP)
        is_neighbour = within_km(tile_xyz[chunk], block_xyz, radius_km) & (
            tile["owner"][chunk, None] != block["owner"]
        )
        counts[chunk] = is_neighbour @ block["weight"].astype(float)
        if tile["upper"][chunk].any():
            cumulative_weights = np.cumsum(is_neighbour * block["weight"], axis=1)
            for name, values in middles.items():
                rank = tile[name][chunk]
                value_at_rank = block["value"][
                    (cumulative_weights >= rank[:, None]).argmax(axis=1)
                ]
                values[chunk] = np.where(
                    (rank > 0) & (rank <= counts[chunk]), value_at_rank, np.nan
                )
    return [
        tile["point"],
        tile[period],
        np.full(len(tile_xyz), block_id.as_py()),
        counts,
        *middles.values(),
    ]


def _fields_to_numpy(rows: pa.StructArray) -> dict[str, np.ndarray]:
    return {name: rows.field(name).to_numpy() for name in rows.type.names}
