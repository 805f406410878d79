"""Tokenize whole documents into token IDs packed as little-endian integers."""

import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from skyledger.llm.arrays import expand_counts, concat_bytes, split_words, text_slices

DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 4 * 1024 * 1024
_WORDS_PER_TEXT = 256
_TEXTS_PER_CALL = 16

# Per-worker limit on the word-to-IDs cache (about 200 MB). Uncached words are re-encoded when they recur.
_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_LENGTH = 32

# Delimits words that are encoded together as one string. Any short, rare, single-token word works.
_SEPARATOR = "~"

# A tokenizer is assumed to discard whitespace if it encodes this text identically whole and word by word.
_PROBE_TEXT = (
    " It's  a\ttest,\r\nof 2 words ~ caf\N{LATIN SMALL LETTER E WITH ACUTE}\v\f(x) "
)


def read_vocabulary(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


def narrowest_id_type(vocabulary: str, *extra_ids: int) -> str:
    """Return the NumPy dtype string for uint16 if every token ID fits, otherwise for uint32."""
    return (
        "<u2"
        if max(*Tokenizer.from_str(vocabulary).get_vocab().values(), *extra_ids) < 2**16
        else "<u4"
    )


def token_pieces(
    docs: DataFrame, max_length: int, vocabulary: str, end_id: int, id_type: str
) -> DataFrame:
    """Replace ``text`` with its token IDs plus ``end_id``, split into chunks of ``max_length`` tokens.

    Each chunk has a zero-based ``piece`` index, its ``start`` offset in the document, ``length`` and ``ids``.
    A document's last chunk may be shorter. Null text is treated as empty. The vocabulary is broadcast, so
    executors do not need a copy of the file.
    """
    # Workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    worker_cache = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})
    chunk_schema = StructType.fromDDL(_PIECE_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = _Encoder(
                worker_cache.value["vocabulary"], id_type
            )
        for rows in (
            batch[part]
            for batch in batches
            for part in text_slices(batch["text"], _SLICE_BYTES)
        ):
            ids, lengths = worker_cache.value["encoder"].encode(rows["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
            row_idx, chunk_idx = expand_counts(-(-lengths // max_length))
            sizes = np.minimum(lengths[row_idx] - chunk_idx * max_length, max_length)
            meta = rows.drop_columns("text").take(row_idx)
            columns = [
                *meta.columns,
                chunk_idx.astype(np.int32),
                chunk_idx * max_length,
                sizes,
                _to_binary_array(ids, sizes),
            ]
            yield pa.record_batch(columns, names=meta.schema.names + chunk_schema.names)

    return docs.mapInArrow(
        tokenize_batches, StructType([*docs.drop("text").schema, *chunk_schema])
    )


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    offsets = (np.concatenate([[0], np.cumsum(lengths)]) * ids.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


class _Encoder:
    """Text encoder. If the tokenizer discards whitespace, IDs are cached per word, which is much faster."""

    def __init__(self, vocabulary: str, id_type: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._id_type = np.dtype(id_type)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._divider = self._encode_each([_SEPARATOR])[0]
        text_ids = self._encode_each([_PROBE_TEXT])[0]
        word_ids = self._encode_each(_PROBE_TEXT.split())[0]
        self._by_word = len(self._divider) == 1 and np.array_equal(text_ids, word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        distinct_words, word_indices, word_counts = split_words(texts)
        packed = self._packed_words(distinct_words).take(word_indices)
        token_offsets = (
            np.concatenate([[0], np.cumsum(pc.binary_length(packed).to_numpy())])
            // self._id_type.itemsize
        )
        lengths = np.diff(token_offsets[np.cumsum(word_counts)], prepend=0)
        return np.frombuffer(concat_bytes(packed), self._id_type), lengths

    def _packed_words(self, words: list[str]) -> pa.BinaryArray:
        packed = pa.array(list(map(self._known.get, words)), pa.binary())
        if not packed.null_count:
            return packed
        is_cache_miss = packed.is_null()
        misses = [
            words[index]
            for index in pc.indices_nonzero(is_cache_miss).to_numpy().tolist()
        ]
        encoded = pa.concat_arrays(
            [
                _to_binary_array(*self._encode_words(batch))
                for batch in batched(misses, _WORDS_PER_TEXT)
            ]
        )
        if len(self._known) < _MAX_CACHED_WORDS:
            entries = zip(misses, encoded.to_numpy(zero_copy_only=False))
            self._known.update(
                entry for entry in entries if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return pc.replace_with_mask(packed, is_cache_miss, encoded)

    def _encode_words(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = self._encode_each([f" {_SEPARATOR} ".join((*words, ""))])
        separator_indices = np.flatnonzero(ids == self._divider)
        if len(separator_indices) != len(words):
            return self._encode_each(list(words))
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            enc.ids
            for batch in batched(texts, _TEXTS_PER_CALL)
            for enc in encode(batch, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(ids), self._id_type), np.fromiter(
            map(len, ids), np.int64
        )
