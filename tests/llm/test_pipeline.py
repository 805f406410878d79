import zlib
from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm.corpus import DOCUMENT_COLUMNS
from skyledger.llm.packing import assemble_sequences
from skyledger.workspace import materialize
from tests.comparison import assert_same_rows
from tests.llm.test_packing import validate_and_count_sequences, reference_chunks
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)

PASSAGE = generate_text("passage", 60)
CLEAN_ROWS = [
    (n, f"{generate_text(n, 150)}\n", "aa", "web" if n % 4 else "forum")
    for n in range(100, 300)
]
DIRTY_ROWS = [
    (1, generate_text("copied", 3000)),
    (2, generate_text("copied", 3000)),
    (3, generate_text("copied", 3000).upper() + " edited"),
    (4, f"{generate_text(4, 200)} {PASSAGE}"),
    (5, f"{PASSAGE}\n{generate_text(5, 200)}"),
    (6, PASSAGE),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = with_clashing_columns(
        documents(spark, [*CLEAN_ROWS, *DIRTY_ROWS, *make_edge_case_rows()])
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    return corpus_dir


@pytest.fixture(scope="module")
def after(spark, folder):
    """Return the output rows of each pipeline stage, keyed by stage name."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        results[name] = docs.collect()
    return results


def ids(rows):
    return {row[0] for row in rows}


def make_sources_df(spark, sizes):
    """Build a DataFrame with one source per entry in `sizes`, each with that many ten-word documents."""
    sources = [
        f"source {index}" for index, size in enumerate(sizes) for _ in range(size)
    ]
    return documents(
        spark,
        [(n, generate_text(n, 10), "aa", source) for n, source in enumerate(sources)],
    )


def test_filters_drop_expected_rows_and_preserve_clean_documents(after):
    assert ids(after["language_id"]).isdisjoint({900, 901, 902, 904})
    assert ids(after["language_id"]) - ids(after["simhash_dedup"]) == {2, 3}
    assert len(after["language_id"]) - len(after["simhash_dedup"]) == 3
    assert ids(after["simhash_dedup"]) - ids(after["substring_dedup"]) == {6}
    deduped = {row.doc_id: row for row in after["substring_dedup"]}
    assert (deduped[4].text, deduped[5].text, deduped[5].n_chars) == (
        f"{generate_text(4, 200)} ",
        generate_text(5, 200),
        len(generate_text(5, 200)),
    )
    assert all(deduped[row[0]][:4] == row for row in CLEAN_ROWS)
    assert all(
        tuple(rows[0].asDict()) == DOCUMENT_COLUMNS
        for rows in list(after.values())[:-1]
    )


def test_source_mixing_meets_budget_without_duplicates(after):
    candidates = after["substring_dedup"]
    sampled = after["source_mixing"]
    assert len(set(sampled)) == len(sampled) and set(sampled) < set(candidates)
    candidate_lengths, sampled_lengths = (
        [len(words(row.text)) for row in rows] for rows in (candidates, sampled)
    )
    assert (
        abs(sum(sampled_lengths) - 0.8 * sum(candidate_lengths))
        <= sum(sorted(candidate_lengths)[-4:]) / 2
    )


@pytest.mark.parametrize("sizes", [[100], [100, 90, 80]])
def test_balanced_sources_are_not_downsampled(spark, sizes):
    docs = make_sources_df(spark, sizes)
    assert_same_rows(corpus_pipeline.balance_sources(spark, docs, ""), docs)


def test_large_source_is_downsampled_only_to_target_entropy(spark):
    # An 84:60 split has an entropy of 0.98 bits.
    sampled = corpus_pipeline.balance_sources(
        spark, make_sources_df(spark, [100, 60]), ""
    ).collect()
    assert Counter(row.source for row in sampled) == {"source 0": 84, "source 1": 60}


def test_tiny_source_does_not_cause_excessive_downsampling(spark):
    sampled = corpus_pipeline.balance_sources(
        spark, make_sources_df(spark, [100, 1]), ""
    ).collect()
    assert Counter(row.source for row in sampled) == {"source 0": 80, "source 1": 1}


def test_packing_covers_all_sampled_documents_and_matches_full_run(
    spark, folder, after
):
    packed = after["best_fit_packing"]
    assert_same_rows(
        [row[:4] for row in packed],
        [piece[:4] for piece in reference_chunks(after["source_mixing"], 4096)],
    )
    validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed], 4096
    )
    assert_same_rows(corpus_pipeline.run(spark, folder), packed)


def test_training_sequences_can_be_assembled_from_output_alone(spark, after):
    packed = after["best_fit_packing"]
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(spark.createDataFrame(packed)).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed
    ]
    assert_same_rows(actual, reference_chunks(after["source_mixing"], 4096))
    assert [zlib.crc32(piece[-1]) for piece in actual] == [
        row.ids_crc32 for row in packed
    ]


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
