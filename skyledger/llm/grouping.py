"""Shared helpers for near-duplicate detection: bounded-size tiling and grouping by connected component."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.workspace import materialize


def assign_tiles(
    df: DataFrame, bucket_keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Add ``bucket_size``, the bucket's number of ``tiles``, and the ``tile`` that each row's ``node`` hashes to."""
    bucket_sizes = materialize(
        df.groupBy(*bucket_keys).agg(F.count("*").alias("bucket_size"))
    )
    with_sizes = lookup_join(
        df, bucket_sizes, bucket_keys, ["node"], counted_in="bucket_size"
    )
    n_tiles = F.ceil(F.col("bucket_size") / tile_size)
    return with_sizes.withColumns(
        {"tiles": n_tiles, "tile": F.pmod(F.xxhash64("node"), n_tiles)}
    )


def with_group_representative(
    members: DataFrame, edges: DataFrame, id_column: str, *tiebreakers: str
) -> DataFrame:
    """Add a representative (``leader``) for members that share a ``node`` or are connected by edges (``a``, ``b``).

    ``leader`` is a struct of the lowest id and its ``tiebreakers`` columns. A null id is chosen only if every id in
    the group is null.
    """
    joined = lookup_join(
        members,
        connected_components(edges),
        ["node"],
        [id_column, *tiebreakers],
        "left",
    )
    grouped = materialize(
        joined.withColumn("component", F.coalesce("component", "node"))
    )
    rank = F.struct(F.isnull(id_column).alias("unnamed"), id_column, *tiebreakers)
    leaders = materialize(
        grouped.groupBy("component").agg(
            F.min(rank).alias("leader"), F.count("*").alias("members")
        )
    )
    return lookup_join(
        grouped, leaders, ["component"], [id_column, *tiebreakers], counted_in="members"
    )
