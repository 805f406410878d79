import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.language_id import (
    ProfileSpace,
    identify_languages,
    keep_known_languages,
    train_language_model,
)
from skyledger.llm.queries import predicted_languages
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    return train_language_model(
        documents(spark, [*rows, *make_edge_case_rows()[:6], (0, "42", "digits")])
    )


def test_held_out_accuracy(spark, recorded_dir):
    labels = dict(
        spark.read.parquet(f"{recorded_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = predicted_languages(spark, recorded_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark, recorded_dir, tmp_path):
    docs = spark.read.parquet(f"{recorded_dir}/documents.parquet")
    corrupted_label = F.when(
        F.expr("crc32(string(doc_id)) % 3 = 1"), "wrong"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", corrupted_label).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        predicted_languages(spark, tmp_path), predicted_languages(spark, recorded_dir)
    )


def test_profile_is_sqrt_weighted_sum_of_nearly_orthogonal_ngram_vectors():
    space = ProfileSpace()
    normalized_text = " " + "ab c да " * 50
    trigram_codepoints = [
        [*map(ord, normalized_text[i : i + 3])] for i in range(len(normalized_text) - 2)
    ]
    ngrams, counts = np.unique(trigram_codepoints, axis=0, return_counts=True)
    signs = 1 - 2 * np.unpackbits(space._bind(ngrams), axis=1).astype(int)
    profile = space.bundle(["x", "", "Ab, c! Да " * 50, "!"])[2]
    assert np.array_equal(profile, np.rint(16 * np.sqrt(counts)) / 16 @ signs)
    assert np.abs(signs @ signs.T / space.dimensions - np.eye(len(signs))).max() < 0.15


def test_text_shorter_than_ngram_has_nonzero_profile():
    assert ProfileSpace(ngram=5).bundle(["a", "", "7"]).any(axis=1).tolist() == [
        True,
        False,
        False,
    ]


def test_prediction_uses_full_text_and_is_robust_to_repeated_phrases(model):
    texts = [
        generate_text(1, 50_000) + " " + generate_text(2, 200_000, "cc"),
        generate_text(1, 100, "bb") + " kalo mina" * 300,
    ]
    assert [model.predict([text])[0][0] for text in texts] == ["cc", "bb"]


def test_edge_case_rows(spark, model):
    mixed_language_row = (1, generate_text(1, 100) + " " + generate_text(2, 2000, "cc"))
    docs = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), mixed_language_row])
    )
    rows = identify_languages(docs.withColumn("Score", F.lit("old")), model).collect()
    assert model.languages == tuple(SYLLABLES) and list(rows[0].asDict()) == [
        *docs.columns,
        "lang_pred",
        "score",
    ]
    assert [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"] == [
        (n, 0) for n in (900, 901, 902, 904)
    ]
    assert [row.lang_pred for row in rows[-7:]] == [
        "aa",
        "bb",
        "aa",
        "aa",
        "aa",
        "aa",
        "cc",
    ]


def test_filters_out_unknown_languages(spark, model):
    rows = [
        (1, generate_text(1, 3)),
        (2, "漢字かな カタカナ " * 9),
        (3, None),
        (4, "1 2"),
    ]
    assert_same_rows(
        keep_known_languages(documents(spark, rows), model).select("doc_id"), [(1,)]
    )


def test_vowel_signs_distinguish_languages_but_do_not_count_as_letters(spark):
    # Two synthetic languages with the same consonants.
    model = train_language_model(
        documents(spark, [(1, "किमिलि मिकि लिमि", "ii"), (2, "कोमोलो मोको लोमो", "oo")])
    )
    docs = documents(
        spark, [(1, "लिकिमि"), (2, "लोकोमो"), (3, "\N{DEVANAGARI VOWEL SIGN O} 7")]
    )
    assert_same_rows(
        identify_languages(docs, model).select("doc_id", "lang_pred"),
        [(1, "ii"), (2, "oo"), (3, "und")],
    )


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "z"), (2, "same words", "y")])
    assert_same_rows(
        identify_languages(docs, train_language_model(docs)).select(
            "lang_pred", "score"
        ),
        [("y", 1.0)] * 2,
    )


def test_empty_input_and_empty_training_set(spark, model):
    empty_model = train_language_model(documents(spark, []))
    docs = documents(spark, [(1, "word"), (2, "7")])
    assert identify_languages(documents(spark, []), model).collect() == []
    assert_same_rows(
        identify_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_same_rows(keep_known_languages(docs, empty_model).select("doc_id"), [(1,)])
