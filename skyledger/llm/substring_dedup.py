"""Exact substring deduplication across a corpus, using relative Lempel-Ziv parsing.

Parsing every document against every reference block would be quadratic, so blocks are built from candidate matches:

1. Each word window gets an anchor: the minimum hash of its shorter n-grams (a minimizer). Identical windows have the
   same anchor, so a window whose anchor occurs nowhere else cannot be a duplicate.
2. All windows with the same anchor get the same partition key, ``home``, and consecutive windows with the same key
   form a passage. A copied page is therefore shuffled intact to the same partition as its original.
3. The passages of several partitions form a reference block. The block is indexed, each passage is factored greedily
   against it, and long factors and the duplicate windows crossing their boundaries become spans.
4. A partition too large for one block is salted across several. Its windows that are unique within a block are then
   matched against the distinct windows of the other blocks by 128-bit digest.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skyledger.llm.arrays import (
    GOLDEN,
    expand_counts,
    mix64,
    combine_sliding_windows,
    split_words,
    text_slices,
)
from skyledger.llm.corpus import DOCUMENT_KEY, stash_columns, with_document_key
from skyledger.llm.expressions import SPACE, WORD, let, range_of, total, words_of
from skyledger.llm.relative_lz import ReferenceBlock
from skyledger.operators.joins import lookup_join, union_all
from skyledger.operators.sizing import shuffle_partitions
from skyledger.workspace import materialize, materialize_compressed

WINDOW_WORDS = 35
BLOCK_WORDS = 65_536

# Maximum windows per passage, regardless of document length.
_SEGMENT_WINDOWS = 2048

# When the corpus is small relative to the cluster, blocks shrink so that every task gets several.
_BLOCKS_PER_TASK = 4
_MIN_BLOCK_WORDS = 8192

_SLICE_BYTES = 1024 * 1024
_RANGE_SCHEMA = "key_id bigint, key_hash bigint, first int, stop int"
_DIGEST = ["digest_a", "digest_b"]


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``window_words`` words that occurs more than once.

    All occurrences are removed, including those within one document, and duplicates are detected on the original
    text. Each word is removed with its trailing whitespace; the rest is unchanged. Adds ``spans``, the zero-based
    word ranges (``first``, ``stop``) that were removed, and ``n_removed``.

    Null, empty and short texts are unchanged, and long texts are searched in full. Identical rows count as
    duplicates of each other, and ids may be null or non-unique. All rows are preserved, as are all columns that do
    not share a name with an output column.
    """
    if window_words < 2:
        raise ValueError("A window must have at least two words.")
    df, restore = stash_columns(docs, "doc_id", "text")
    keyed = with_document_key(df)
    texts = keyed.select(*DOCUMENT_KEY, "text")
    candidates = _shared_ranges(_compute_anchors(texts, window_words))
    ranges = _assign_blocks(candidates, window_words, block_words)
    # Rows with the same id and text cannot be salted across blocks, so keep one for other documents to match.
    passages = _extract_passages(
        texts.dropDuplicates(DOCUMENT_KEY), ranges, window_words
    )
    parsed = materialize_compressed(_parse_blocks(passages, window_words))
    # The retained row is never compared with its own copies, so mark them as duplicates without parsing.
    duplicate_rows = candidates.filter("repeated_row").withColumn(
        "stop", F.col("stop") + window_words - 1
    )
    with_spans = keyed.join(
        _merge_spans(union_all([_find_duplicate_spans(parsed), duplicate_rows])),
        DOCUMENT_KEY,
        "left",
    )
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    n_removed = total(F.transform("spans", lambda span: span["stop"] - span["first"]))
    return restore(
        _remove_spans(with_spans).withColumn("n_removed", n_removed),
        "spans",
        "n_removed",
    )


def _ngram_hashes(
    vocab: list[str], word_ids: np.ndarray, n: int, seed: int
) -> np.ndarray:
    """Hash every sequence of ``n`` consecutive words."""
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, vocab), repeat(seed)),
        np.uint64,
        len(vocab),
    )
    return combine_sliding_windows(
        hashes[word_ids], n, lambda left, right: mix64(left * GOLDEN + right)
    )


def _build_range_columns(
    keys: pa.RecordBatch | pa.Table,
    row_idx: np.ndarray,
    first: np.ndarray,
    stop: np.ndarray,
) -> dict:
    bounds = {"first": first.astype(np.int32), "stop": stop.astype(np.int32)}
    return {name: keys[name].take(row_idx) for name in DOCUMENT_KEY} | bounds


def _compute_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Group each document's consecutive windows into ranges by ``anchor``, counting its occurrences as ``hits``."""
    ngram_size = math.ceil(width / 3)

    def anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in text_slices(batch["text"], _SLICE_BYTES)
        ):
            vocab, word_ids, lengths = split_words(chunk["text"])
            row, window = expand_counts(np.maximum(lengths - width + 1, 0))
            hashes = _ngram_hashes(vocab, word_ids, ngram_size, seed=0)
            position = (np.cumsum(lengths) - lengths)[row] + window
            anchor = combine_sliding_windows(
                hashes, width - ngram_size + 1, np.minimum
            )[position]
            starts = np.flatnonzero(
                (anchor != np.roll(anchor, 1)) | (window % _SEGMENT_WINDOWS == 0)
            )
            sizes = np.diff(starts, append=len(anchor))
            range_idx, offset = expand_counts(sizes + width - ngram_size)
            hits = np.bincount(
                range_idx[
                    hashes[position[starts][range_idx] + offset]
                    == anchor[starts][range_idx]
                ]
            )
            columns = _build_range_columns(
                chunk, row[starts], window[starts], window[starts] + sizes
            )
            yield pa.record_batch(
                columns
                | {
                    "anchor": anchor[starts].view(np.int64),
                    "hits": hits.astype(np.int32),
                }
            )

    return materialize(
        texts.mapInArrow(anchor_batches, f"{_RANGE_SCHEMA}, anchor bigint, hits int")
    )


def _shared_ranges(anchors: DataFrame) -> DataFrame:
    """Merge windows whose anchor occurs more than once into maximal ranges with the same partition key, ``home``."""
    anchors = anchors.withColumn("segment", F.expr(f"first div {_SEGMENT_WINDOWS}"))
    partition_key = F.min(F.xxhash64(*DOCUMENT_KEY, "segment"))
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("hits").alias("occurrences"), partition_key.alias("home")
    )
    shared = materialize_compressed(anchor_counts.filter("occurrences > 1"))
    matched = lookup_join(
        anchors.drop("hits"),
        shared,
        ["anchor"],
        [*DOCUMENT_KEY, "first"],
        counted_in="occurrences",
    )
    starts = F.collect_set("first")
    stops = F.collect_set("stop")
    outer_bounds = (
        F.sort_array(F.array_except(left, right))
        for left, right in ((starts, stops), (stops, starts))
    )
    merged = matched.groupBy(*DOCUMENT_KEY, "segment", "home").agg(
        F.zip_with(*outer_bounds, range_of).alias("ranges"),
        (F.count("*") > F.size(starts)).alias("repeated_row"),
    )
    return materialize_compressed(
        merged.select(*DOCUMENT_KEY, "home", "repeated_row", F.inline("ranges"))
    )


def _assign_blocks(ranges: DataFrame, width: int, block_words: int) -> DataFrame:
    """Assign each range to a ``block``, and set ``split`` if its partition is salted across several blocks."""
    word_count = F.sum(F.col("stop") - F.col("first") + width - 1)
    partition_sizes = materialize(
        ranges.groupBy("home").agg(
            word_count.alias("words"), F.count("*").alias("passages")
        )
    )
    total_words = partition_sizes.agg(F.sum("words")).first()[0] or 0
    min_blocks = _BLOCKS_PER_TASK * shuffle_partitions(ranges.sparkSession)
    block_words = min(block_words, max(total_words // min_blocks, _MIN_BLOCK_WORDS))
    num_blocks = max(math.ceil(total_words / block_words), min_blocks)
    num_salts = F.ceil(F.col("words") / block_words)
    block = F.pmod(
        F.xxhash64("home", F.pmod(F.xxhash64(*DOCUMENT_KEY, "first"), num_salts)),
        F.lit(num_blocks),
    )
    with_sizes = lookup_join(
        ranges,
        partition_sizes,
        ["home"],
        [*DOCUMENT_KEY, "first"],
        counted_in="passages",
    )
    return with_sizes.withColumns({"block": block, "split": num_salts > 1})


def _extract_passages(texts: DataFrame, ranges: DataFrame, width: int) -> DataFrame:
    """Return each range of windows with the text it covers as ``passage``."""
    range_list = F.collect_list(F.struct("first", "stop", "block", "split"))
    with_ranges = texts.join(
        ranges.groupBy(*DOCUMENT_KEY).agg(range_list.alias("wanted")), DOCUMENT_KEY
    )

    def add_passage(words: Column, span: Column) -> Column:
        passage_words = F.slice(
            words, span["first"] + 1, span["stop"] - span["first"] + width - 1
        )
        return span.withField("passage", F.concat_ws(" ", passage_words))

    passages = let(
        words_of("text"),
        lambda words: F.transform("wanted", lambda span: add_passage(words, span)),
    )
    return with_ranges.select(*DOCUMENT_KEY, F.inline(passages))


def _parse_blocks(passages: DataFrame, width: int) -> DataFrame:
    """Return each block's duplicate spans (null digest) and the distinct windows of salted partitions (with digest)."""

    def parse_block(table: pa.Table) -> pa.Table:
        vocab, word_ids, lengths = split_words(table["passage"].combine_chunks())
        block = ReferenceBlock(word_ids, lengths)
        first = table["first"].to_numpy()
        is_duplicate = block.repeated_windows(width)

        run_starts, run_stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        row = np.searchsorted(block.stops, run_starts)
        offset = first[row] - block.starts[row]
        spans = _build_range_columns(
            table, row, run_starts + offset, run_stops + offset + width - 1
        )

        row, window = expand_counts((lengths - width + 1) * table["split"].to_numpy())
        position = block.starts[row] + window
        a, b = (
            _ngram_hashes(vocab, word_ids, width, seed)[position - row].view(np.int64)
            for seed in (1, 2)
        )
        unique_idx = np.unique(np.stack([a, b], axis=1).view("V16"), return_index=True)[
            1
        ]
        start = (first[row] + window)[unique_idx]
        windows = _build_range_columns(table, row[unique_idx], start, start + width)
        windows |= {
            "digest_a": a[unique_idx],
            "digest_b": b[unique_idx],
            "alone": ~is_duplicate[position[unique_idx]],
        }
        return pa.concat_tables(
            [pa.table(windows), pa.table(spans)], promote_options="default"
        )

    schema = f"{_RANGE_SCHEMA}, digest_a bigint, digest_b bigint, alone boolean"
    return passages.groupBy("block").applyInArrow(parse_block, schema)


def _find_duplicate_spans(parsed: DataFrame) -> DataFrame:
    """Return spans duplicated within a block, plus windows that are unique in their block but occur in another."""
    duplicate_digests = (
        parsed.filter("digest_a IS NOT NULL")
        .groupBy(*_DIGEST)
        .count()
        .filter("count > 1")
    )
    cross_block_duplicates = parsed.filter("alone").join(
        duplicate_digests, _DIGEST, "left_semi"
    )
    return parsed.filter("digest_a IS NULL").unionByName(cross_block_duplicates)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    With starts and stops sorted separately, a gap occurs exactly where a stop is less than the next start.
    """
    bounds = [
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("first", "stop")
    ]
    starts = F.expr(
        "filter(firsts, (first, i) -> nvl(get(stops, i - 1) < first, true))"
    )
    stops = F.expr("filter(stops, (stop, i) -> nvl(stop < get(firsts, i + 1), true))")
    merged = F.zip_with(starts, stops, range_of)
    return (
        spans.groupBy(*DOCUMENT_KEY)
        .agg(*bounds)
        .select(*DOCUMENT_KEY, merged.alias("spans"))
    )


def _remove_spans(docs: DataFrame) -> DataFrame:
    def drop_span_words(words: Column) -> Column:
        starts = F.array_prepend("spans.stop", F.lit(0))
        stops = F.array_append("spans.first", F.size(words))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(words, start + 1, stop - start),
            )
        )

    remaining_words = let(
        F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), 0), drop_span_words
    )
    cleaned_text = F.concat_ws(
        "", F.regexp_extract("text", f"^{SPACE}*", 0), remaining_words
    )
    return docs.withColumn(
        "text", F.when(F.size("spans") > 0, cleaned_text).otherwise(F.col("text"))
    )
