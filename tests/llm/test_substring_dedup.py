import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.queries import repeated_passages
from skyledger.llm.relative_lz import ReferenceBlock
from skyledger.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_matches_crosscheck, assert_same_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)


def find_duplicate_window_starts(texts, width):
    windows = [
        [tuple(text[start : start + width]) for start in range(len(text) - width + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        [start for start, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]


def assert_agrees_with_brute_force(docs, rows, width, **options):
    texts = [words(row[1]) for row in rows]
    expected = []
    for row, text, starts in zip(
        rows, texts, find_duplicate_window_starts(texts, width)
    ):
        removed = {start + offset for start in starts for offset in range(width)}
        expected.append(
            (
                row[0],
                [word for index, word in enumerate(text) if index not in removed],
                len(removed),
            )
        )
    actual = remove_repeated_passages(docs, width, **options)
    assert actual.columns == [*docs.columns, "spans", "n_removed"]
    assert_same_rows(
        [(row.doc_id, words(row.text), row.n_removed) for row in actual.collect()],
        expected,
    )


def test_query_matches_crosscheck_sql(spark, recorded_dir):
    assert assert_matches_crosscheck(spark, repeated_passages, recorded_dir) > 0


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=40), min_size=1, max_size=5
    ),
    st.integers(2, 7),
)
def test_lz_factorization_finds_all_repeated_windows(passages, width):
    block = ReferenceBlock(np.concatenate(passages), np.array([*map(len, passages)]))
    expected = [
        offset + start
        for offset, starts in zip(
            block.starts, find_duplicate_window_starts(passages, width)
        )
        for start in starts
    ]
    assert np.flatnonzero(block.repeated_windows(width)).tolist() == expected


def test_finds_repeated_window_spanning_factor_boundary():
    block = ReferenceBlock(
        np.array([0, 1, 2, 3, 4, 0, 1, 2, 1, 2, 3, 4]), np.array([5, 3, 4])
    )
    assert [bounds[:2].tolist() for bounds in block.factors()] == [[0, 3], [3, 5]]
    assert np.flatnonzero(block.repeated_windows(4)).tolist() == [1, 10]


def test_edge_case_rows(spark):
    shared = generate_text("shared", 35)
    short = generate_text("short", 34)
    texts = [
        f"a {shared} b",
        f"c {shared}",
        f"d {short} e",
        f"f {short} g",
        "la " * 36,
        "ti " * 35,
        "do re " * 5000,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts),
        (20, " ".join(words(generate_text("long", 30_000))[2000:9000])),
    ]
    assert_agrees_with_brute_force(
        with_clashing_columns(documents(spark, rows)), rows, 35
    )


@pytest.mark.parametrize(("width", "vocabulary"), [(35, 1000), (9, 3)])
def test_frequent_passage_split_across_blocks_matches_brute_force(
    spark, no_broadcasts, width, vocabulary
):
    rng = random.Random(width)
    passage = [str(rng.randrange(vocabulary)) for _ in range(120)]
    variants = [
        [word if rng.random() > 0.06 else "x" for word in passage] for _ in range(150)
    ]
    rows = [
        (n, " ".join(text))
        for n, text in enumerate([*variants, *(text[20:90] for text in variants[:30])])
    ]
    assert_agrees_with_brute_force(documents(spark, rows), rows, width, block_words=150)


@pytest.mark.parametrize("block_words", [65_536, 40])
def test_removes_passage_shared_only_with_duplicate_rows(
    spark, no_broadcasts, block_words
):
    copied, quoted = (" ".join(f"{letter}{n}" for n in range(70)) for letter in "cq")
    quotes = [
        (3, f"a {' '.join(words(quoted)[:35])} b"),
        (4, f"c {' '.join(words(quoted)[36:])} d"),
    ]
    rows = [(1, copied), (1, copied), (2, copied), *[(None, quoted)] * 50, *quotes]
    assert_agrees_with_brute_force(
        documents(spark, rows), rows, 35, block_words=block_words
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "  keep\n\nthis a b\tc\nand  this\n"),
        (2, "a  b c"),
        (3, " clean\r\n"),
        (4, None),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows), 3)
        .sort("doc_id")
        .select("text", "spans")
        .collect()
    )
    assert actual == [
        ("  keep\n\nthis and  this\n", [(2, 5)]),
        ("", [(0, 3)]),
        (" clean\r\n", []),
        (None, []),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
