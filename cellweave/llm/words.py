"""Vectorized word tokenization and hashing of UTF-8 text with NumPy.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Tasks process their
Arrow batches in slices of about a megabyte, which keeps the arrays small enough to fit in the CPU cache.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 1 << 20
MAX_BATCH_TEXTS = 1 << 10
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


class TokenizedTexts(NamedTuple):
    """Word offsets and hashes. Word ``i`` is ``folded[start[i]:end[i]]``; text ``t`` spans words ``first[t]:first[t + 1]``."""

    folded: bytes
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield each consecutive batch's row slice and texts as bytes. Texts are never split; nulls become empty bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES // MAX_BATCH_TEXTS
    )
    batch_ids = (np.cumsum(sizes) - sizes) // MAX_BATCH_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(texts)]
    ):
        yield slice(start, end), texts[start:end].to_pylist()


def split_words(texts: list[bytes]) -> TokenizedTexts:
    """Tokenize texts and hash each word. Normalization preserves byte offsets relative to ``text_start``."""
    normalized = b" ".join([b"", *texts, b""]).translate(_BYTE_NORMALIZATION_TABLE)
    in_word = np.frombuffer(normalized, np.uint8) != 0x20
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = np.cumsum([1] + [len(text) + 1 for text in texts])
    return TokenizedTexts(
        normalized,
        text_starts,
        np.searchsorted(starts, text_starts),
        starts,
        ends,
        hash_spans(normalized, starts, ends),
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span ``data[starts[i]:ends[i]]``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_span_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_span_indices] - 1) // 8
    span_indices = np.repeat(long_span_indices, extra_block_counts)
    offsets = 8 * concat_ranges(np.ones_like(long_span_indices), extra_block_counts)
    extra_blocks = (
        uint64_view[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(extra_blocks) + GOLDEN_RATIO * offsets.astype(np.uint64)),
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate every ``range(starts[i], starts[i] + lengths[i])`` into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
