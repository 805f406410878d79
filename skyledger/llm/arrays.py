"""Vectorized helpers shared by operators that process Arrow batches within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The SplitMix64 finalizer multipliers, and 2**64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def combine_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining overlapping windows of doubling size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and zero-based position in that group, given ``counts[i]`` items in group i."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def text_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield consecutive slices to limit memory use. Texts are never split; an oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                side="right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index into it, and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, trimmed.type), trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    word_counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return (
        words.dictionary.to_numpy(zero_copy_only=False).tolist(),
        words.indices.to_numpy(),
        word_counts,
    )


def concat_bytes(values: pa.Array) -> pa.Buffer:
    """Return a zero-copy buffer of a binary array's concatenated values. The array must not contain nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[large_binary.offset :]
    return (data_buffer or pa.py_buffer(b""))[
        int(offsets[0]) : int(offsets[len(large_binary)])
    ]
