"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.workspace import materialize

EDGES_PER_CHUNK = 1_000_000

# At or below this edge count, more iterations only add overhead, so the remaining edges are contracted as one chunk.
_LAST_EDGES = 100_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the ``component`` ID of every ``node`` in the undirected bigint edges (``a``, ``b``).

    Each iteration contracts chunks of edges to their lowest-ranked nodes using a new pseudo-random ranking.
    If chunks assign a node to different roots, edges between those roots carry over to the next iteration.
    As in randomised contraction (Bögeholz, Brand and Todor, 2020), each iteration is expected to eliminate a
    constant fraction of the nodes, so the iteration count grows with the logarithm of the component size
    rather than with path length. Each task holds at most one chunk in memory, regardless of node degree.
    """
    parent_maps = []
    # Contract within each partition first to avoid shuffling dense neighbourhoods.
    edges = materialize(
        _contract_edges(_rank_edges(edges, seed=0), edges_per_chunk).toDF("a", "b")
    )
    while edges.count() > min(edges_per_chunk, _LAST_EDGES):
        roots = _contract_edges(
            _rank_edges(edges, seed=len(parent_maps) + 1).hint("rebalance", "higher"),
            edges_per_chunk,
        )
        parents = materialize(
            roots.withColumn("parent", F.min("root").over(Window.partitionBy("node")))
        )
        parent_maps.append(parents.select("node", "parent").distinct())
        root_edges = parents.filter(F.col("root") != F.col("parent"))
        edges = materialize(
            root_edges.select(
                F.col("root").alias("a"), F.col("parent").alias("b")
            ).distinct()
        )
    parent_maps.append(
        materialize(
            _contract_edges(_rank_edges(edges, seed=0).repartition(1), edges_per_chunk)
        )
    )
    return _resolve_roots(parent_maps)


def _resolve_roots(parent_maps: list[DataFrame]) -> DataFrame:
    labels = parent_maps[-1].toDF("node", "component")
    for parent_map in reversed(parent_maps[:-1]):
        joined = lookup_join(
            parent_map, labels.toDF("parent", "component"), ["parent"], ["node"], "left"
        )
        labels = materialize(
            joined.select("node", F.coalesce("component", "parent").alias("component"))
        )
    return labels


def _rank_edges(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.select(
        "a",
        "b",
        *[
            F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ],
    )
    return ranked.withColumn("higher", F.expr("if(rank_a > rank_b, a, b)"))


def _contract_edges(ranked_edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Map each ``node`` to the lowest-ranked ``root`` it is connected to within each chunk of edges."""

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_chunk_roots, _chunks(batches, edges_per_chunk))

    # A total ordering ensures that a task retried after executor loss produces identical chunks.
    sorted_edges = ranked_edges.sortWithinPartitions("higher", "a", "b").drop("higher")
    return sorted_edges.mapInArrow(contract_chunks, "node bigint, root bigint")


def _chunks(batches: Iterator[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        buffer = table.to_batches() if len(table) else []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _chunk_roots(chunk: pa.Table) -> pa.RecordBatch:
    endpoints, ranks = (
        np.concatenate([chunk[prefix + col].to_numpy() for col in "ab"])
        for prefix in ("", "rank_")
    )
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    nodes = nodes[rank_order]
    a, b = np.split(np.argsort(rank_order)[node_indices], 2)
    return pa.record_batch(
        {"node": nodes, "root": nodes[label_components(a, b, len(nodes))]}
    )


def label_components(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label each zero-indexed node with the lowest node in its component, given the edges (``a``, ``b``).

    Alternates between hooking each root to its lowest neighbour and path compression until no edges remain.
    """
    roots = np.arange(node_count)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        a, b = roots[a], roots[b]
    return roots
