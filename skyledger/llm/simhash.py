"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparisons.

Distinct fingerprints are partitioned into tiles that each have a single popcount. The popcounts of two fingerprints
within the Hamming radius differ by at most that radius, so only those tile pairs are generated. Each pair is
compared exhaustively with XOR and popcount.

Popcount pruning alone leaves about half of all pairs. To keep the work proportional to the corpus size, tiles are
built within shards of fingerprints that match under a bit mask. Several masks are used, chosen so that two
fingerprints within the radius always share at least one shard.
"""

import math
from collections.abc import Iterator
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.llm.corpus import DOCUMENT_KEY, stash_columns, with_document_key
from skyledger.llm.grouping import assign_tiles, with_group_representative
from skyledger.operators.components import label_components
from skyledger.operators.sizing import repartition_for_fanout
from skyledger.workspace import materialize

SHINGLE_WORDS = 3
RADIUS = 3
TILE_SIZE = 1024
SHARD_SIZE = 8192

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_COUNT = 65_535


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a bigint: the bits set in over half of the shingles' XXH64 hashes, counting duplicates.

    Only A to Z are lower-cased. A text shorter than a shingle counts as one shingle. Null or wordless text gives 0.
    """

    def compute_simhash(raw: bytes | None) -> int:
        words = (raw or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        bit_votes = np.zeros(_BITS, np.int64)
        for hashes in batched(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), _SHINGLES_PER_COUNT
        ):
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(
                -1, _BITS
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hashes
            )
        return int.from_bytes(np.packbits(bit_votes > 0), "big", signed=True)

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([compute_simhash(raw.as_py()) for raw in texts], pa.int64())

    return fingerprints(as_column(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Null and empty texts share the
    fingerprint 0, long texts are not truncated, and duplicate rows each get a result. Null ids are skipped when
    choosing the lowest, so ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    Empty input gives empty output.
    """
    groups = _groups(
        with_document_key(docs.select("doc_id", "text")), shingle_words, radius
    )
    return groups.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep only the row with the lowest id in each of the ``near_duplicate_groups``, preserving all columns.

    Ties on id are broken by row content. Exactly one row is kept, even among exact duplicates.
    """
    df, restore = stash_columns(docs, "doc_id", "text")
    keyed = with_document_key(df)
    is_leader = F.struct(*DOCUMENT_KEY) == F.struct(
        *[f"leader.{name}" for name in DOCUMENT_KEY]
    )
    leader_keys = (
        _groups(keyed, shingle_words, radius).filter(is_leader).select(*DOCUMENT_KEY)
    )
    tiebreakers = [F.col(name).cast("string") for name in df.columns if name != "text"]
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*tiebreakers)
    )
    return restore(
        keyed.join(leader_keys, DOCUMENT_KEY, "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )


def link_fingerprints(
    nodes: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) over ``node`` with the same connected components as all pairs within the radius."""
    if not 0 <= radius < _BITS:
        raise ValueError(f"The radius must be from 0 to {_BITS - 1} bits.")
    distinct = materialize(nodes.select("node").distinct())
    masks = F.array(
        *[
            F.lit(mask).cast("bigint")
            for mask in shard_masks(distinct.count(), radius, shard_size)
        ]
    )
    sharded = distinct.withColumn("mask", F.explode(masks)).select(
        "node",
        F.xxhash64("mask", F.expr("node & mask")).alias("shard"),
        F.bit_count("node").alias("ones"),
    )
    tiled = assign_tiles(sharded, ["shard", "ones"], tile_size)
    tiles = materialize(
        tiled.groupBy("shard", "ones", "tile").agg(
            F.collect_list("node").alias("nodes")
        )
    )
    pairs = (
        tiles.withColumn(
            "other_ones", F.explode(F.sequence("ones", F.col("ones") + radius))
        )
        .join(
            tiles.toDF("shard", "other_ones", "other_tile", "other_nodes"),
            ["shard", "other_ones"],
        )
        .filter("ones < other_ones OR tile <= other_tile")
    )

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                [tile.values.to_numpy() for tile in column] for column in batch.columns
            )
            a, b = np.hstack(
                [_compare_tiles(left, right, radius) for left, right in zip(*sides)]
            )
            yield pa.record_batch({"a": a, "b": b})

    repartitioned = repartition_for_fanout(
        pairs, "shard", "ones", "tile", "other_ones", "other_tile"
    )
    return materialize(
        repartitioned.select("nodes", "other_nodes").mapInArrow(
            compare_pairs, "a bigint, b bigint"
        )
    )


def shard_masks(
    count: int, radius: int = RADIUS, shard_size: int = SHARD_SIZE
) -> list[int]:
    """Return bit masks for sharding ``count`` fingerprints, so any two within ``radius`` match under at least one.

    Each combination of ``key_fields`` out of ``radius + key_fields`` bit fields is a mask (Manku, Jain and Das Sarma,
    2007). More fields allow smaller shards but need more masks, so the number that minimises comparisons is used.
    The defaults give four masks for up to a billion fingerprints, and ten for up to 250 billion.
    """
    target_bits = math.ceil(math.log2(max(count / shard_size, 1)))

    def field_width(key_fields: int) -> int:
        return min(math.ceil(target_bits / key_fields), _BITS // (radius + key_fields))

    def estimate_comparisons(key_fields: int) -> float:
        num_shards = 2 ** (key_fields * field_width(key_fields))
        return math.comb(radius + key_fields, key_fields) * max(
            count / num_shards, shard_size
        )

    key_fields = min(range(1, _BITS - radius + 1), key=estimate_comparisons)
    width = field_width(key_fields)
    field_masks = [
        ((1 << width) - 1) << (i * width) for i in range(radius + key_fields)
    ]
    masks = set(map(sum, combinations(field_masks, key_fields)))
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _groups(keyed: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    members = materialize(
        keyed.select(
            "doc_id", *DOCUMENT_KEY, fingerprint("text", shingle_words).alias("node")
        )
    )
    return with_group_representative(
        members, link_fingerprints(members, radius), "doc_id", *DOCUMENT_KEY
    )


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a spanning forest of the matches between two tiles, so a dense cluster yields fewer edges than nodes."""
    within_radius = (
        np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
        <= radius
    )
    left_idx, right_idx = np.divmod(np.flatnonzero(within_radius), len(right))
    nodes = np.concatenate([left, right])
    roots = nodes[label_components(left_idx, right_idx + len(left), len(nodes))]
    return np.stack([nodes, roots])[:, nodes != roots]
