import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm.packing import (
    assemble_sequences,
    split_documents,
    assign_groups,
    pack_pieces,
    place,
)
from skyledger.llm.queries import packed_pieces
from skyledger.llm.tokens import read_vocabulary
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.texts import (
    CLASHING_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def reference_token_ids(texts, vocab_path=None):
    tokenizer = Tokenizer.from_str(read_vocabulary(vocab_path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def reference_chunks(rows, capacity, vocab_path=None):
    return [
        (
            row[0],
            start // capacity,
            start,
            len(chunk := ids[start : start + capacity]),
            np.array(chunk, "<u4").tobytes(),
        )
        for row, ids in zip(
            rows, reference_token_ids([row[1] for row in rows], vocab_path)
        )
        for start in range(0, len(ids), capacity)
    ]


def validate_and_count_sequences(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and fit, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(map(tuple, placements)):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_query_matches_tokenizer_and_packs_near_optimally(spark, recorded_dir):
    expected = reference_chunks(
        to_tuples(spark.read.parquet(f"{recorded_dir}/documents.parquet")), 4096
    )
    packed = packed_pieces(spark, recorded_dir).collect()
    assert_same_rows(
        [row[:5] for row in packed],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed], 4096
    )
    assert num_sequences <= math.ceil(sum(row.length for row in packed) / 4096) + 1


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_whole_document_tokenization(spark, vocabulary):
    rng = random.Random(3)
    vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    fragments = [*"aJS's 1~.\t\n\x85\xa0 ́̌Σİ가", " ", " ", "<|endoftext|>"]
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(200)),
    ]
    pieces = split_documents(
        with_clashing_columns(documents(spark, rows)), 64, vocab_path
    )
    assert_same_rows(pieces, reference_chunks(rows, 64, vocab_path))


def test_pairs_large_pieces_then_places_small_ones_by_best_fit():
    assert place([7, 6, 5, 5, 12, 1, 4], 12).tolist() == [
        [1, 0],
        [2, 0],
        [2, 6],
        [1, 7],
        [0, 0],
        [2, 11],
        [3, 0],
    ]
    with pytest.raises(ValueError):
        place([13], 12)


def test_packing_is_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [*make_edge_case_rows(), *((n, generate_text(n, n % 20)) for n in range(300))],
    )
    pieces = with_clashing_columns(split_documents(docs, 64))
    packed, repacked = (
        pack_pieces(df, 64, pieces_per_group=200)
        for df in (pieces, pieces.repartition(5))
    )
    assert set(CLASHING_NAMES) < set(packed.columns)
    assert_same_rows(packed, repacked)
    rows = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 64
    ) == len(sequences)
    for row in rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets


def test_duplicate_pieces_with_null_doc_ids_are_packed_without_skew(
    spark, no_broadcasts
):
    skewed_exprs = (
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 1, id % 40 + 1) AS length",
    )
    pieces = spark.range(6000).selectExpr("id AS row", *skewed_exprs)
    assert (
        max(
            size
            for _, size in to_tuples(
                assign_groups(pieces, 200).groupBy("group").count()
            )
        )
        < 400
    )
    placements = to_tuples(
        pack_pieces(pieces, 64, pieces_per_group=200).select(
            "sequence_id", "offset", "length"
        )
    )
    assert len(placements) == 6000
    assert (
        validate_and_count_sequences(placements, 64)
        < 1.03 * sum(length for *_, length in placements) / 64
    )


def test_empty_input(spark):
    assert pack_pieces(split_documents(documents(spark, []))).isEmpty()
