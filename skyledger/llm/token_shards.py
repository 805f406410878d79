"""Write and read token ID shards in training order.

Documents are concatenated and split into fixed-length sequences. A keyed permutation assigns each sequence a
slot, and each contiguous range of slots forms one shard: a file of raw token IDs with a fixed stride. A trainer
reads the shards sequentially and can resume from any slot with a single seek.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.files import Folder
from skyledger.llm.arrays import concat_bytes
from skyledger.llm.corpus import salt_duplicate_ranks
from skyledger.llm.permutation import FeistelPermutation
from skyledger.llm.storage import create_output_folder, new_file, open_file
from skyledger.llm.tokens import (
    END_ID,
    narrowest_id_type,
    read_vocabulary,
    token_pieces,
)
from skyledger.workspace import materialize_compressed, scratch_scope

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 8192
PAD_ID = 0

_LAYOUT_FILE = "layout.json"
_SEQUENCES_PER_READ = 1024

# Token counts are aggregated into 2**16 rank buckets, which bounds the data that is collected and broadcast.
_STRETCH_BITS = 16


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any slot. Written last, so it also serves as the completion marker."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    pad_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def order(self) -> FeistelPermutation:
        return FeistelPermutation(self.sequences, self.key)

    def slots_of(self, shard: int) -> range:
        return range(
            shard * self.sequences_per_shard,
            min((shard + 1) * self.sequences_per_shard, self.sequences),
        )


def shard_name(shard: int) -> str:
    """Return the file name for a shard."""
    return f"shard-{shard:08d}.bin"


def write_token_shards(
    docs: DataFrame,
    path: str,
    key: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    pad_id: int = PAD_ID,
    passes: int = 2,
) -> ShardLayout:
    """Tokenize the documents, append ``end_id`` to each, and write shards to the new or empty folder ``path``.

    The output depends only on the rows and ``key``, not on the input partitioning. Only the last sequence of the
    corpus is padded. IDs are stored as 16-bit integers if the vocabulary allows. Writing is split into ``passes``
    that each shuffle only their own shards, so more passes use less disk space.

    Null or empty text produces only ``end_id``, and long text spans multiple sequences. Every row is written,
    including duplicates and rows with a null ID. Extra columns are ignored. Empty input gives a layout with no shards.
    """
    folder = create_output_folder(docs.sparkSession, path)
    vocabulary = read_vocabulary(tokenizer_path)
    id_type = narrowest_id_type(vocabulary, end_id, pad_id)
    rank = F.xxhash64(F.lit(str(key)), "doc_id", "text")
    with scratch_scope():
        ranked = salt_duplicate_ranks(docs.select(rank.alias("rank"), "doc_id", "text"))
        numbered = ranked.withColumn("row", F.monotonically_increasing_id())
        chunks, n_tokens = _assign_token_positions(
            token_pieces(numbered, sequence_length, vocabulary, end_id, id_type)
        )
        layout = ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, id_type, pad_id, key
        )
        fragments = _split_at_sequence_boundaries(chunks, layout)
        shards_per_pass = max(1, -(-layout.shards // passes))
        for start in range(0, layout.shards, shards_per_pass):
            _write_shards(
                fragments,
                range(start, min(start + shards_per_pass, layout.shards)),
                layout,
                folder.uri,
            )
    folder.add_text(_LAYOUT_FILE, json.dumps(asdict(layout)))
    return layout


def read_token_shards(spark: SparkSession, path: str, first_slot: int = 0) -> DataFrame:
    """Read the sequences starting at ``first_slot`` without scanning any earlier data.

    Each row has ``slot``, ``shard``, ``byte_offset``, ``ids``, ``sequence_id`` (the index before shuffling) and
    ``n_tokens`` (the length excluding padding).
    """
    folder = Folder(spark, path)
    layout = ShardLayout(**json.loads(folder.read_text(_LAYOUT_FILE)))
    uri = folder.uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            shard_slots = layout.slots_of(shard)
            with open_file(f"{uri}/{shard_name(shard)}") as file:
                if file.size() != len(shard_slots) * layout.stride:
                    raise OSError(
                        f"{uri}/{shard_name(shard)} does not have the size that its layout states."
                    )
                for start in range(
                    max(shard_slots.start, first_slot),
                    shard_slots.stop,
                    _SEQUENCES_PER_READ,
                ):
                    slots = np.arange(
                        start, min(start + _SEQUENCES_PER_READ, shard_slots.stop)
                    )
                    data = file.read_at(
                        len(slots) * layout.stride,
                        (start - shard_slots.start) * layout.stride,
                    )
                    ids = pa.Array.from_buffers(
                        pa.binary(layout.stride), len(slots), [None, pa.py_buffer(data)]
                    )
                    columns = {
                        "slot": slots,
                        "sequence_id": layout.order.backward(slots),
                        "ids": ids.cast(pa.binary()),
                    }
                    yield pa.record_batch(columns)

    first_shard = first_slot // layout.sequences_per_shard
    shards = spark.range(
        first_shard, layout.shards, numPartitions=max(1, layout.shards - first_shard)
    )
    remaining_tokens = layout.tokens - F.col("sequence_id") * layout.sequence_length
    return shards.mapInArrow(
        read_shards, "slot bigint, sequence_id bigint, ids binary"
    ).select(
        "slot",
        "sequence_id",
        _quotient("slot", layout.sequences_per_shard).alias("shard"),
        (F.col("slot") % layout.sequences_per_shard * layout.stride).alias(
            "byte_offset"
        ),
        F.least(remaining_tokens, F.lit(layout.sequence_length)).alias("n_tokens"),
        "ids",
    )


def _quotient(expression: str, divisor: int) -> Column:
    return F.expr(f"({expression}) div {divisor}")


def _assign_token_positions(chunks: DataFrame) -> tuple[DataFrame, int]:
    """Return the chunks with their global token ``position`` in ``rank`` order, and the total token count."""
    bucket = F.shiftrightunsigned("rank", 64 - _STRETCH_BITS)
    bucket_window = Window.partitionBy("stretch").orderBy(
        "rank", "doc_id", "row", "piece"
    )
    running_total = F.sum("length").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = chunks.withColumn("stretch", bucket).select(
        "stretch", running_total.alias("stop"), "length", "ids"
    )
    materialized = materialize_compressed(with_offsets)
    bucket_totals = (
        materialized.groupBy("stretch")
        .agg(F.max("stop").alias("tokens"))
        .toArrow()
        .sort_by("stretch")
    )
    token_counts = bucket_totals["tokens"].to_numpy()
    bucket_offsets = pa.table(
        {
            "stretch": bucket_totals["stretch"],
            "before": np.cumsum(token_counts) - token_counts,
        }
    )
    joined = materialized.join(
        F.broadcast(chunks.sparkSession.createDataFrame(bucket_offsets)), "stretch"
    )
    return joined.selectExpr(
        "before + stop - length AS position", "length", "ids"
    ), int(token_counts.sum())


def _split_at_sequence_boundaries(chunks: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split chunks at sequence boundaries, assign each fragment a ``slot``, and pad the final sequence."""

    @F.arrow_udf("bigint")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(layout.order.forward(sequence_ids.to_numpy()))

    seq_len = layout.sequence_length
    position = F.col("position")
    end = F.expr("position + length")
    spanned_sequences = F.sequence(
        _quotient("position", seq_len), _quotient("position + length - 1", seq_len)
    )
    start = F.greatest(position, F.col("sequence") * seq_len)
    stop = F.least(end, (F.col("sequence") + 1) * seq_len)
    byte_offset, n_bytes = (
        ((hi - lo) * layout.id_bytes).cast("int")
        for lo, hi in ((position, start), (start, stop))
    )
    ids = F.substring("ids", byte_offset + 1, n_bytes)
    padding = np.full(-layout.tokens % seq_len, layout.pad_id, layout.id_type).tobytes()
    return chunks.withColumn("sequence", F.explode(spanned_sequences)).select(
        # Marked nondeterministic only to stop Spark from evaluating the UDF again for the downstream slot filter.
        assign_slots.asNondeterministic()("sequence").alias("slot"),
        start.alias("position"),
        F.when(stop == layout.tokens, F.concat(ids, F.lit(padding)))
        .otherwise(ids)
        .alias("ids"),
    )


def _write_shards(
    fragments: DataFrame, shards: range, layout: ShardLayout, uri: str
) -> None:
    """Write a range of shards, one per task. Slots are contiguous, so partition bounds need no sampling."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        shard = first_batch["shard"][0].as_py()
        with new_file(f"{uri}/{shard_name(shard)}") as file:
            bytes_written = sum(
                file.write(concat_bytes(batch["ids"]))
                for batch in chain([first_batch], batches)
            )
            if bytes_written != len(layout.slots_of(shard)) * layout.stride:
                raise OSError(f"Shard {shard} did not get exactly its sequences.")
        yield pa.record_batch({"shard": [shard]})

    shard_fragments = fragments.withColumn(
        "shard", _quotient("slot", layout.sequences_per_shard)
    )
    shard_fragments = shard_fragments.filter(
        F.col("shard").between(shards[0], shards[-1])
    )
    partitioned = shard_fragments.repartitionById(
        len(shards), (F.col("shard") - shards[0]).cast("int")
    )
    sorted_fragments = partitioned.sortWithinPartitions("slot", "position").select(
        "shard", "ids"
    )
    materialize_compressed(sorted_fragments.mapInArrow(write_shard, "shard bigint"))
