"""Bin packing of documents into bounded-length sequences, splitting only documents that exceed the capacity.

A sequence holds at most two pieces longer than a third of the capacity, so these are paired first. The smaller
pieces are then placed by best-fit decreasing. Pieces are hash-partitioned into groups that are packed
independently; each group has the corpus's length distribution and wastes about one sequence.
"""

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import stash_columns
from skyledger.llm.tokens import END_ID, read_vocabulary, token_pieces
from skyledger.operators.joins import lookup_join
from skyledger.workspace import materialize, materialize_compressed

CAPACITY = 4096
PIECES_PER_GROUP = 20_000

_SEQUENCES_PER_GROUP = 2**32

# A group will not exceed its target size by this factor by chance, but it can with duplicate or null ids.
_SKEW_FACTOR = 2


def split_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only
    documents longer than ``capacity`` have multiple pieces. A null or empty text yields just the end id. Duplicate
    rows and rows with null ids each count as a document. Other columns are ignored. Empty input gives empty output.
    """
    return token_pieces(
        docs.select("doc_id", "text"),
        capacity,
        read_vocabulary(tokenizer_path),
        end_id,
        "<u4",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Sequences are contiguous, with at most ``capacity`` ids.

    Ties on length are broken by ``doc_id`` and ``piece``, nulls last, so the result is independent of input order
    and partitioning, except as noted in ``assign_groups``. Duplicate pieces are all packed. Other columns are
    preserved unless they share a name with an output column.
    """
    df, restore = stash_columns(pieces, "doc_id", "piece", "length")
    with_row_ids = materialize_compressed(
        df.withColumn("row", F.monotonically_increasing_id())
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence_ids, offsets = place(table["length"].to_pylist(), capacity).T
        sequence_ids = sequence_ids + table["group"][0].as_py() * _SEQUENCES_PER_GROUP
        return pa.table(
            {"row": table["row"], "sequence_id": sequence_ids, "offset": offsets.copy()}
        )

    lengths = assign_groups(
        with_row_ids.select("row", "doc_id", "piece", "length"), pieces_per_group
    )
    placements = lengths.groupBy("group").applyInArrow(
        pack_group, "row bigint, sequence_id bigint, offset bigint"
    )
    return restore(with_row_ids.join(placements, "row"), "sequence_id", "offset")


def assign_groups(
    pieces: DataFrame, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece to a ``group`` of bounded size. Requires a unique ``row`` id.

    The group is a hash of ``doc_id``, ``piece`` and ``length``. If duplicate keys skew a group, its pieces are
    redistributed over all groups by ``row``, so their assignment depends on input order and partitioning.
    """
    num_groups = F.lit(max(1, math.ceil(pieces.count() / pieces_per_group)))
    assigned = pieces.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece", "length"), num_groups)
    )
    sizes = assigned.groupBy("group").agg(F.count("*").alias("crowd"))
    skewed_groups = materialize(
        sizes.filter(F.col("crowd") > _SKEW_FACTOR * pieces_per_group)
    )
    flagged = lookup_join(
        assigned, skewed_groups, ["group"], ["row"], "left", counted_in="crowd"
    )
    return flagged.withColumn(
        "group", F.nvl2("crowd", F.pmod(F.xxhash64("row"), num_groups), "group")
    ).drop("crowd")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's ``ids``, with the ``offsets`` at which attention should reset."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def place(lengths: list[int], capacity: int) -> np.ndarray:
    """Bin-pack one group and return the (sequence, offset) of each item."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Pieces must have from 1 to {capacity} ids.")
    placements = np.empty((len(lengths), 2), np.int64)
    items = sorted((length, item_idx) for item_idx, length in enumerate(lengths))
    first_large = bisect_left(items, (capacity // 3 + 1,))
    small = items[:first_large]
    large = items[first_large:]

    bins: list[tuple[int, int]] = []
    while large:
        used, item_idx = large.pop()
        placements[item_idx] = len(bins), 0
        if num_candidates := bisect_left(large, (capacity - used + 1,)):
            length, paired_idx = large.pop(num_candidates - 1)
            placements[paired_idx] = len(bins), used
            used += length
        bins.append((capacity - used, len(bins)))

    bins.sort()
    for length, item_idx in reversed(small):
        best_fit = bisect_left(bins, (length,))
        remaining, sequence_id = (
            bins.pop(best_fit) if best_fit < len(bins) else (capacity, len(bins))
        )
        placements[item_idx] = sequence_id, capacity - remaining
        insort(bins, (remaining - length, sequence_id))
    return placements
