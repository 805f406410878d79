"""Embedding deduplication with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004) and exact cosine similarity.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table buckets the vectors by
several Gaussian projections, quantised to cells four radii wide. Buckets are split into tiles, and each tile pair is
scored with one matrix multiplication. Tasks emit only link counts and a spanning forest, never the full pair list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import GOLDEN, mix64
from skyledger.llm.grouping import assign_tiles, with_group_representative
from skyledger.operators.components import label_components
from skyledger.operators.joins import lookup_join, union_all
from skyledger.operators.sizing import shuffle_partitions, repartition_for_fanout
from skyledger.workspace import materialize, materialize_compressed

MIN_COSINE = 0.9
RECALL = 0.99
BUCKET_SIZE = 512
TILE_SIZE = 1024

# Each table shuffles every vector once, so tables are processed in small batches to bound disk usage. A pass takes
# more tables only when tasks would otherwise get too few tiles to balance the load.
_TABLES_PER_PASS = 4
_TILES_PER_TASK = 40

_CELL_RADII = 4
_VECTOR_GRID = 2.0**22
_PROJECTION_GRID = 2.0**12

# For vectors closer than this many radii, the extra tables needed to separate them cost more than comparing them.
_CLOSEST_UNRELATED_RADII = 2


@dataclass(frozen=True)
class HashTables:
    """An LSH family of ``tables`` hash functions, each combining ``projections`` quantised random projections."""

    tables: int
    projections: int
    cell_width: float
    seed: int = 0
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def sized_for(
        cls,
        count: int,
        min_cosine: float,
        recall: float,
        bucket_size: int,
        seed: int = 0,
        usual_cosine: float = 0.0,
    ) -> "HashTables":
        """Choose enough projections to limit unrelated collisions to ``bucket_size``, and enough tables for ``recall``.

        ``usual_cosine`` is the assumed similarity between unrelated vectors. It affects only the cost.
        """
        radius = math.sqrt(2 - 2 * min_cosine)
        distance = max(
            math.sqrt(2 - 2 * usual_cosine), _CLOSEST_UNRELATED_RADII * radius
        )
        false_positive_rate = _collision_probability(_CELL_RADII * radius / distance)
        projections = max(
            1, math.ceil(math.log(bucket_size / count, false_positive_rate))
        )
        tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-(_collision_probability(_CELL_RADII) ** projections))
        )
        return cls(tables, projections, _CELL_RADII * radius, seed)

    def buckets(self, unit_vectors: np.ndarray, n_tables: int) -> np.ndarray:
        """Return the bucket key of each unit vector in each of the first ``n_tables`` tables.

        Vectors and projections are rounded to grids on which their products are exact, so the buckets are the same
        on every machine regardless of summation order.
        """
        count, dim = unit_vectors.shape
        if dim not in self._drawn:
            rng = np.random.default_rng([self.seed, dim])
            n_projections = self.tables * self.projections
            directions = np.rint(
                rng.standard_normal((n_projections, dim)) * _PROJECTION_GRID
            )
            self._drawn[dim] = directions, rng.random(n_projections)
        directions, offsets = (
            cached[: n_tables * self.projections] for cached in self._drawn[dim]
        )
        projected = (
            np.rint(unit_vectors * _VECTOR_GRID)
            @ directions.T
            / (_VECTOR_GRID * _PROJECTION_GRID)
        )
        cells = (
            np.floor(projected / self.cell_width + offsets)
            .astype(np.int64)
            .view(np.uint64)
        )
        keys = np.full((count, n_tables), dim, np.uint64)
        for cell in np.moveaxis(cells.reshape(count, n_tables, self.projections), 2, 0):
            keys = mix64(keys * GOLDEN + cell)
        return keys.view(np.int64)


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    bucket_size: int = BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each (``vec_id``, ``embedding``) row.

    Pairs below ``min_cosine`` are never linked. Pairs at the threshold are found with probability ``recall``, more
    similar pairs with higher probability, and identical vectors always. ``component_id`` is the lowest id in the
    connected component, and that id is the one kept.

    Null, empty and zero vectors and those with a null or non-finite element are never linked, nor are pairs with
    different dimensions. Duplicate rows link to each other and get the same result. Null ids are skipped when
    choosing the lowest id. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("The cosine and the recall must lie between 0 and 1.")
    df = vectors.select("vec_id", "embedding")
    is_valid = _is_finite_nonzero(F.col("embedding"))
    embedding_counts = (
        df.filter(is_valid).groupBy("embedding").agg(F.count("*").alias("copies"))
    )
    distinct = materialize(
        embedding_counts.withColumn("node", F.monotonically_increasing_id())
    )
    count = max(distinct.count(), 1)
    lsh = HashTables.sized_for(
        count, min_cosine, recall, bucket_size, seed, mean_cosine(distinct)
    )
    hashed = materialize(
        repartition_for_fanout(distinct, "node").withColumn(
            "buckets", _lsh_buckets(lsh)
        )
    )
    per_pass = max(
        _TABLES_PER_PASS,
        shuffle_partitions(df.sparkSession) * _TILES_PER_TASK * tile_size // count,
    )
    passes = (
        _tile_pairs(hashed, tables, tile_size)
        for tables in batched(range(lsh.tables), per_pass)
    )
    matches = union_all(
        materialize_compressed(_compare(pairs, lsh, min_cosine)) for pairs in passes
    )

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.join(degrees, "node", "left").withColumn(
        "n_links", F.expr("nvl(links, 0) + copies - 1")
    )
    members = lookup_join(
        df.filter(is_valid),
        materialize(nodes),
        ["embedding"],
        ["vec_id"],
        counted_in="copies",
    )
    forest = matches.filter("node != root").select(
        F.col("node").alias("a"), F.col("root").alias("b")
    )
    grouped = with_group_representative(
        materialize(members.select("vec_id", "node", "n_links")), forest, "vec_id"
    )
    valid_rows = grouped.select(
        "vec_id", "n_links", F.col("leader.vec_id").alias("component_id")
    )
    invalid_rows = df.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    return valid_rows.union(invalid_rows).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def mean_cosine(vectors: DataFrame) -> float:
    """Return the mean pairwise cosine similarity of finite, non-zero ``embedding`` vectors, to two decimals.

    Embeddings are often concentrated in a narrow cone, which calls for finer buckets. No pairs are generated: the
    squared norm of the sum of the unit vectors equals the sum of all their cosines. Vectors of different dimensions
    are treated as orthogonal. Returns 0 for fewer than two vectors.
    """

    def sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [
                unit_vectors.sum(axis=0)
                for _, unit_vectors in _normalize_by_dimension(batch["embedding"])
            ]
            yield pa.record_batch({"parts": sums})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_unit_vectors, "parts array<double>"
    )
    elements = partial_sums.select(
        F.size("parts").alias("length"),
        F.posexplode("parts").alias("dimension", "part"),
    )
    squares = elements.groupBy("length", "dimension").agg(
        (F.sum("part") ** 2).alias("square")
    )
    if (count := vectors.count()) < 2:
        return 0.0
    return round(
        (squares.agg(F.sum("square")).first()[0] - count) / (count * (count - 1)), 2
    )


def _collision_probability(width: float) -> float:
    """Return the probability that two points collide in one projection, with cells ``width`` times their distance."""
    return (
        math.erf(width / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(width**2) / 2) / width
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of the same dimension in double precision, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _normalize_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row mask and normalised vectors."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, _normalize_vectors(vectors.filter(dims == dim))


def _lsh_buckets(lsh: HashTables) -> Column:
    @F.arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), lsh.tables), np.int64)
        for mask, unit_vectors in _normalize_by_dimension(vectors):
            keys[mask] = lsh.buckets(unit_vectors, lsh.tables)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * lsh.tables, keys.ravel()
        )

    return compute_buckets("embedding")


def _tile_pairs(
    hashed: DataFrame, tables: tuple[int, ...], tile_size: int
) -> DataFrame:
    """Return one row per tile pair within a bucket, with its ``table`` and the ``members`` of both tiles."""
    buckets = F.posexplode(F.slice("buckets", tables[0] + 1, len(tables))).alias(
        "table", "bucket"
    )
    bucketed = hashed.select("node", "copies", "embedding", buckets).withColumn(
        "table", F.col("table") + tables[0]
    )
    paired = (
        assign_tiles(bucketed, ["table", "bucket"], tile_size)
        .filter("bucket_size > 1")
        .withColumn("partner", F.explode(F.expr("sequence(0, tiles - 1)")))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
    )
    pair_key = ("table", "bucket", "low", "high")
    member = F.expr(
        "struct(node, copies, embedding, tile = low AS in_low, tile = high AS in_high)"
    )
    grouped = (
        repartition_for_fanout(paired, *pair_key)
        .groupBy(*pair_key)
        .agg(F.collect_list(member).alias("members"))
    )
    return grouped.select("table", "members")


def _compare(pairs: DataFrame, lsh: HashTables, min_cosine: float) -> DataFrame:
    """Return each linked ``node`` per tile pair, with its linked row count (``links``) and local component ``root``."""

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["table"].to_pylist(), batch["members"])
            matches = np.hstack(
                [
                    _compare_tiles(members.values, table, lsh, min_cosine)
                    for table, members in rows
                ]
            )
            yield pa.record_batch(list(matches), names=["node", "links", "root"])

    return pairs.mapInArrow(compare_pairs, "node bigint, links bigint, root bigint")


def _compare_tiles(
    members: pa.StructArray, table: int, lsh: HashTables, min_cosine: float
) -> np.ndarray:
    nodes, copies, in_low, in_high = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "copies", "in_low", "in_high")
    )
    vectors, low, high = (
        _normalize_vectors(members.field("embedding")),
        np.flatnonzero(in_low),
        np.flatnonzero(in_high),
    )
    is_match = vectors[low] @ vectors[high].T >= min_cosine
    if in_low.all() and in_high.all():
        is_match = np.triu(is_match, 1)
    rows = is_match.any(axis=1)
    columns = is_match.any(axis=0)
    if not rows.any():
        return np.empty((3, 0), np.int64)
    low, high, is_match = (
        low[rows],
        high[columns],
        is_match[rows].compress(columns, axis=1),
    )
    # Deduplicate across tables: count a pair only in the first table where it shares a bucket.
    for low_buckets, high_buckets in zip(
        *(lsh.buckets(vectors[side], table).T.copy() for side in (low, high))
    ):
        is_match &= low_buckets[:, None] != high_buckets
    rows, columns = np.divmod(np.flatnonzero(is_match), len(high))
    a, b = low[rows], high[columns]
    links = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    return np.stack([nodes, links, nodes[label_components(a, b, len(nodes))]])[
        :, links > 0
    ]
