import re
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest

from skyledger.llm.line_frequency import BoilerplateThresholds, remove_frequent_lines
from skyledger.llm.queries import document_quality
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.test_substring_dedup import find_duplicate_window_starts
from tests.llm.texts import (
    assert_native,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)


def normalised_lines(text):
    return [
        tuple(tokens)
        for line in (text or "").split("\n")
        if (tokens := words(re.sub("[0-9]+", "0", line.lower())))
    ]


def reference_quality(rows):
    distinct_docs = {(doc_id, text, source) for doc_id, text, _, source, *_ in rows}
    doc_freq = Counter(
        (source, line)
        for _, text, source in distinct_docs
        for line in set(normalised_lines(text))
    )
    for doc_id, text, _, source, *_ in rows:
        tokens, lines = words(text), [
            line for line in (text or "").split("\n") if words(line)
        ]
        num_repeated = len(
            {
                start + offset
                for start in find_duplicate_window_starts([tokens], 8)[0]
                for offset in range(8)
            }
        )
        failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
        removed_lengths = [
            len(line) for line in normalised_lines(text) if doc_freq[source, line] > 10
        ]
        depleted = bool(removed_lengths) and len(tokens) - sum(removed_lengths) < max(
            20, 0.3 * len(tokens)
        )
        num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        metrics = (
            len("".join(tokens)),
            num_symbols,
            len(lines) - len(set(lines)),
            num_repeated,
        )
        yield doc_id, len(tokens), *metrics, failed, not (failed or depleted), len(
            removed_lengths
        ), sum(removed_lengths), depleted


def test_query_matches_brute_force(spark, recorded_dir):
    result = document_quality(spark, recorded_dir)
    assert_native(result)
    assert_same_rows(
        result,
        reference_quality(
            to_tuples(spark.read.parquet(f"{recorded_dir}/documents.parquet"))
        ),
    )


@pytest.mark.parametrize("filled", [True, False])
def test_edge_case_rows_and_empty_input(spark, tmp_path, no_broadcasts, filled):
    ngram = generate_text(8, 8)
    texts = [
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        "<a>\n<a>\n<a> \n\n\n \n \n",
        "no " * 20_000,
    ]
    footer_rows = [
        (50 + n, f"{generate_text(n, 3 * n)}\nPage {n} of  12\nPAGE 1 of 1")
        for n in range(12)
    ]
    docs = documents(
        spark,
        [*make_edge_case_rows(), *enumerate(texts), *footer_rows] if filled else [],
    )
    with_clashing_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        document_quality(spark, tmp_path), reference_quality(to_tuples(docs))
    )


def test_line_frequency_counts_distinct_documents_per_host(spark):
    null_host_rows = [
        (1, "Menu\n\nown words\nmenu", "aa", None),
        (2, "MENU ", "aa", None),
        (3, "menu\nx", "aa", None),
    ]
    other_host_rows = [
        (4, "menu\nmenu\nmenu", "aa", "other"),
        *[(5, "menu", "aa", "other")] * 3,
    ]
    docs = with_clashing_columns(documents(spark, [*null_host_rows, *other_host_rows]))
    cleaned = remove_frequent_lines(
        docs, BoilerplateThresholds(max_documents=2, min_words_left=2)
    )
    assert cleaned.columns == [
        *docs.columns,
        "n_lines_removed",
        "n_words_removed",
        "depleted",
    ]
    expected = [(1, "\nown words", 2, False), (2, "", 1, True), (3, "x", 1, True)]
    unchanged = [(doc_id, text, 0, False) for doc_id, text, *_ in other_host_rows]
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_lines_removed", "depleted"),
        [*expected, *unchanged],
    )


def test_line_in_eleven_documents_is_removed_regardless_of_host_size(spark, tmp_path):
    texts = [generate_text("template", 30)] * 11 + [generate_text("rarer", 30)] * 10
    shared = [
        (n, text, "aa", host)
        for host in ("small", "large")
        for n, text in enumerate(texts)
    ]
    unrelated = [(n, generate_text(n, 6), "aa", "large") for n in range(100, 12_100)]
    documents(spark, [*shared, *unrelated]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = document_quality(spark, tmp_path).collect()
    assert sorted(row.doc_id for row in actual if row.depleted) == sorted(
        [*range(11)] * 2
    )
    assert_same_rows(actual, reference_quality([*shared, *unrelated]))


def test_line_is_removed_only_if_it_also_exceeds_max_share(spark):
    docs = documents(spark, [(n, "rare" if n < 4 else "usual") for n in range(10)])
    cleaned = remove_frequent_lines(
        docs, BoilerplateThresholds(max_documents=2, max_share=0.4)
    )
    assert_same_rows(cleaned.select("text"), [("rare",)] * 4 + [("",)] * 6)


def test_removes_long_duplicated_list_and_preserves_line_order(spark):
    entries = "\n".join(map("".join, product(ascii_lowercase, repeat=3)))
    docs = documents(
        spark,
        [
            (n, f"{marker} opens\n\n{entries}\n{marker} closes\n")
            for n, marker in enumerate("xyz")
        ],
    )
    cleaned = remove_frequent_lines(docs, BoilerplateThresholds(max_documents=2))
    expected = [(f"{marker} opens\n\n{marker} closes\n", 26**3) for marker in "xyz"]
    assert_same_rows(cleaned.select("text", "n_lines_removed"), expected)
