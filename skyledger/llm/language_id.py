"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. An n-gram is the product of its letter vectors, each rotated by its
position. A text's profile is the sum of its n-grams, and a language's prototype is the sum of its text profiles. The
prediction is the prototype with the highest cosine similarity. The model holds one vector per language regardless
of training set size.

N-grams are weighted by the square root of their count in the text, so one repeated phrase cannot dominate.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import GOLDEN, mix64, text_slices
from skyledger.llm.corpus import stash_columns

UNDETERMINED = "und"
MIN_SCORE = 0.08
MAX_LANGUAGES = 2000

_SPACE_CODE_POINT = ord(" ")
_NGRAMS_PER_PRODUCT = 512

# Texts in the same slice are counted in one pass. A longer text is counted on its own in chunks, so a profile never
# depends on the other texts in the batch.
_TEXTS_PER_SLICE = 64
_SLICE_BYTES = 250_000
_LETTERS_PER_COUNT = 256 * 1024

# Weights are quantised to multiples of this step, so their sums are exact in any order.
_WEIGHT_STEP = 1 / 16


@dataclass(frozen=True)
class ProfileSpace:
    """Text-to-vector encoder. Higher ``dimensions`` (a multiple of 64) separate more, and more similar, languages."""

    dimensions: int = 1024
    ngram: int = 3
    seed: int = 0

    def bundle(self, texts: list[str]) -> np.ndarray:
        """Return the profile vector of each text."""
        letters, text_ids = _extract_code_points(texts, self.ngram)
        profiles = np.zeros((len(texts), self.dimensions))
        for start in range(0, len(letters) - self.ngram + 1, _LETTERS_PER_COUNT):
            chunk = slice(start, start + _LETTERS_PER_COUNT + self.ngram - 1)
            ngrams, counts = self._count(letters[chunk], text_ids[chunk], len(texts))
            bits = self._bind(ngrams)
            weights = np.rint(np.sqrt(counts) / _WEIGHT_STEP) * _WEIGHT_STEP
            for offset in range(0, len(bits), _NGRAMS_PER_PRODUCT):
                block = slice(offset, offset + _NGRAMS_PER_PRODUCT)
                profiles -= 2 * (
                    weights[:, block]
                    @ np.unpackbits(bits[block], axis=1).astype(np.float32)
                )
            profiles += weights.sum(axis=1, keepdims=True)
        return profiles

    def _count(
        self, letters: np.ndarray, text_ids: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams and their counts per text. N-grams that span two texts are not counted."""
        ngrams = np.lib.stride_tricks.sliding_window_view(letters, self.ngram)
        keys = np.zeros(len(ngrams), np.uint64)
        for position in range(self.ngram):
            keys = keys * GOLDEN + ngrams[:, position]
        encoded = pa.array(keys).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        n_distinct = len(encoded.dictionary)
        example_indices = np.empty(n_distinct, np.int64)
        example_indices[ngram_ids] = np.arange(len(ngram_ids))
        start_text_ids = text_ids[: len(ngrams)]
        ngram_text_ids = np.where(
            start_text_ids == text_ids[self.ngram - 1 :], start_text_ids, n_texts
        )
        counts = np.bincount(
            ngram_text_ids * n_distinct + ngram_ids,
            minlength=(n_texts + 1) * n_distinct,
        )
        return ngrams[example_indices], counts.reshape(-1, n_distinct)[:n_texts].astype(
            np.float32
        )

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the n-gram vectors as packed bits. A set bit encodes -1, so multiplication becomes XOR."""
        n_words = self.dimensions // 64
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        letter_seeds = mix64(alphabet.astype(np.uint64) * GOLDEN + np.uint64(self.seed))
        vectors = mix64(
            letter_seeds[:, None] + np.arange(n_words, dtype=np.uint64) * GOLDEN
        )
        bound = np.zeros((len(ngrams), n_words), "<u8")
        for letters in letter_ids.reshape(ngrams.shape).T:
            bound = np.roll(bound, 1, axis=1) ^ vectors[letters]
        return bound.view(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """One unit-length prototype vector for each of the ``languages``, which are sorted alphabetically."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its cosine similarity to that prototype, clipped at 0."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        profiles = self.space.bundle(texts)
        norms = np.linalg.norm(profiles, axis=1)
        cosines = profiles @ self.prototypes.T / np.maximum(norms, 1)[:, None]
        closest = np.array(self.languages, object)[cosines.argmax(axis=1)]
        return np.where(norms > 0, closest, UNDETERMINED), cosines.max(axis=1).clip(
            0, 1
        ).round(12)


def train_language_model(
    docs: DataFrame, space: ProfileSpace = ProfileSpace()
) -> LanguageModel:
    """Train one prototype per ``lang`` on the full ``text`` of every row where both are non-null.

    Duplicate rows count each time, and languages whose texts contain no letters are omitted. Empty input gives a
    model with no languages. To bound the model size, more than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            sums = np.zeros((len(labels.dictionary), space.dimensions))
            for chunk in text_slices(batch["text"], _SLICE_BYTES, _TEXTS_PER_SLICE):
                np.add.at(
                    sums,
                    labels.indices[chunk].to_numpy(),
                    space.bundle(batch["text"][chunk].to_pylist()),
                )
            yield pa.record_batch({"lang": labels.dictionary, "profile": list(sums)})

    profiles = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(bundle_by_language, "lang string, profile array<double>")
    )
    sums = (
        profiles.select("lang", F.posexplode("profile").alias("dimension", "part"))
        .groupBy("lang", "dimension")
        .agg(F.sum("part").alias("part"))
        .limit(MAX_LANGUAGES * space.dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(sums) > MAX_LANGUAGES * space.dimensions:
        raise ValueError(f"The column lang names more than {MAX_LANGUAGES} languages.")
    prototypes = sums["part"].to_numpy().reshape(-1, space.dimensions)
    languages = sums["lang"].to_numpy()[:: space.dimensions]
    norms = np.linalg.norm(prototypes, axis=1)
    return LanguageModel(
        space,
        tuple(languages[norms > 0]),
        prototypes[norms > 0] / norms[norms > 0, None],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` between 0 and 1, based only on each row's full ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
    are broken alphabetically. All rows and columns are preserved, but outputs replace input columns of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.prototypes)
    )
    space = model.space

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        texts, local_model = texts.fill_null(""), LanguageModel(
            space, *broadcast_model.value
        )
        slices = text_slices(texts, _SLICE_BYTES, _TEXTS_PER_SLICE)
        languages, scores = map(
            np.concatenate,
            zip(*(local_model.predict(texts[s].to_pylist()) for s in slices)),
        )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    df, restore = stash_columns(docs, "text")
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on its result.
    predicted = df.withColumn("prediction", predict.asNondeterministic()("text"))
    return restore(predicted.select("*", "prediction.*"), "lang_pred", "score")


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter the output of ``identify_languages`` to rows that match a trained language with at least ``min_score``.

    The default is roughly the highest score that text in an unknown script reaches by chance. A model with no
    languages cannot score anything, so only texts without letters are dropped.
    """
    known = (
        (F.col("score") > 0) & (F.col("score") >= min_score)
        if model.languages
        else F.col("text").rlike(r"\p{L}")
    )
    return identify_languages(docs, model).filter(known)


def _extract_code_points(texts: list[str], ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased words, with a space around each word, and each code point's text index.

    Combining marks stay part of their words, since many scripts use them for vowels. Text without letters has no words.
    """
    lowered = [
        f" {text.lower()} " if any(map(str.isalpha, text)) else " " for text in texts
    ]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    code_map = np.full(codes.max() + 1, _SPACE_CODE_POINT, np.uint32)
    distinct_codes = np.flatnonzero(np.bincount(codes)).tolist()
    alphabet = [
        code
        for code in distinct_codes
        if unicodedata.category(chr(code)).startswith(("L", "M"))
    ]
    code_map[alphabet] = alphabet
    codes = code_map[codes]
    lengths = np.fromiter(map(len, lowered), np.int64)
    starts = np.cumsum(lengths) - lengths
    mask = codes != _SPACE_CODE_POINT
    mask[1:] |= mask[:-1].copy()
    mask[starts] = np.logical_or.reduceat(mask, starts)
    lengths = np.add.reduceat(mask, starts, dtype=np.int64)
    # Pad very short texts with spaces so that any text with a letter yields at least one n-gram.
    padding = np.where(lengths > 0, np.maximum(ngram - lengths, 0), 0)
    letters = (
        np.insert(
            codes[mask], np.repeat(np.cumsum(lengths), padding), _SPACE_CODE_POINT
        )
        if padding.any()
        else codes[mask]
    )
    return letters, np.repeat(np.arange(len(texts)), lengths + padding)
