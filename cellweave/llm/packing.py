"""Pack tokenized documents into fixed-size windows, preserving order and minimizing padding and split penalties.

Documents are concatenated into one token stream in ``doc_id`` order. A window may end at a document boundary with
no penalty, at a sentence boundary with a small penalty, or inside a long sentence with a larger one. Dynamic
programming finds the split points that minimize the sum of padding and penalties.

The stream is partitioned into shards of consecutive documents, so text is shuffled once and tokens are never
shuffled. Shard boundaries come from row hashes instead of Spark's range sampling, which makes packing deterministic.
"""

import os
import re
from collections import deque
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from cellweave.llm.words import hash_spans, concat_ranges, iter_text_batches

SHARD_BYTES = 8 << 20
MAX_SHARDS = 1 << 17
SAMPLES_PER_SHARD = 16
# Number of tokens a task optimizes at a time. Only the last window of each block may be significantly underfilled.
BLOCK_TOKENS = 6_000_000
MAX_CACHED_WORDS = 3_000_000
WORDS_PER_CALL = 512

PIECE_SCHEMA = (
    "doc_id long, start long, length long, token_bytes binary, doc_tokens long, "
    "sequence_id long, offset long, padded_length long"
)
# One space or newline followed by letters, digits or ASCII punctuation, excluding the < that starts special tokens.
_PLAIN_WORD = re.compile(r"[ \n][\w!-;=-~]+")
_PROBE_TEXT = "It's  12.50 €, isn't it?!\n\nÉcole, ΟΔΟΣ \u00a0 x\u0301. \u0301y (a-b).\t<|endoftext|> 字 done. "


class TokenStream(NamedTuple):
    """Token ids of consecutive documents, with the end offsets of each document and sentence."""

    ids: np.ndarray
    document_ends: np.ndarray
    sentence_ends: np.ndarray


class WordEncoder:
    """Tokenizer wrapper that caches token ids per word, which is many times faster than encoding full texts.

    A word includes its leading whitespace, and a period or comma after a letter counts as a separate word.
    Standard BPE tokenizers never merge across these boundaries, so the ids match those of the full text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        """Reset the cache: the sorted, sentinel-terminated word hashes, their offsets and lengths, and the id pool."""
        self.hashes = np.array([np.iinfo(np.uint64).max], dtype=np.uint64)
        self.offsets = np.zeros(1, dtype=np.int32)
        self.lengths = np.zeros(1, dtype=np.int32)
        self.pool = bytearray()

    def encode(self, texts: list[bytes], end_id: int) -> TokenStream:
        """Encode texts into one token stream, appending ``end_id`` to each text."""
        data = b"".join(texts)
        text_ends = np.cumsum([len(text) for text in texts])
        boundaries, is_sentence_end = _find_word_boundaries(data, text_ends)
        offsets, lengths = self._look_up(data, boundaries[:-1], boundaries[1:])

        ids = np.frombuffer(self.pool, "<u4")[concat_ranges(offsets, lengths)]
        token_offsets = np.concatenate([[0], np.cumsum(lengths)])
        end_offsets = token_offsets[np.searchsorted(boundaries, text_ends)]
        n_preceding_texts = np.searchsorted(
            text_ends, boundaries[is_sentence_end], side="right"
        )
        return TokenStream(
            np.insert(ids, end_offsets, end_id),
            end_offsets + np.arange(1, len(texts) + 1),
            token_offsets[is_sentence_end] + n_preceding_texts,
        )

    def _look_up(
        self, data: bytes, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset and length in the id pool, tokenizing and caching any cache misses."""
        if (
            len(self.hashes) > MAX_CACHED_WORDS
            or len(self.pool) > 32 * MAX_CACHED_WORDS
        ):
            self.forget()
        word_codes, hashes = pd.factorize(hash_spans(data, start, end), sort=True)
        span_indices = np.empty(len(hashes), dtype=np.int64)
        span_indices[word_codes] = np.arange(len(word_codes))
        slots = np.searchsorted(self.hashes, hashes)
        offsets = self.offsets[slots]
        lengths = self.lengths[slots]

        cache_misses = np.flatnonzero(self.hashes[slots] != hashes)
        for batch_start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch = cache_misses[batch_start : batch_start + WORDS_PER_CALL]
            spans = zip(
                start[span_indices[batch]].tolist(), end[span_indices[batch]].tolist()
            )
            ids, lengths[batch] = self._tokenize(
                [data[low:high].decode(errors="replace") for low, high in spans]
            )
            offsets[batch] = (
                len(self.pool) // 4 + np.cumsum(lengths[batch]) - lengths[batch]
            )
            self.pool += ids.tobytes()
        self.hashes = np.insert(self.hashes, slots[cache_misses], hashes[cache_misses])
        self.offsets = np.insert(
            self.offsets, slots[cache_misses], offsets[cache_misses]
        )
        self.lengths = np.insert(
            self.lengths, slots[cache_misses], lengths[cache_misses]
        )
        return offsets[word_codes].astype(np.int64), lengths[word_codes].astype(
            np.int64
        )

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count per word.

        Call overhead is about the cost of encoding one word, so plain words are encoded as one string and their
        tokens are mapped back by offset. Other words could merge with their neighbors and are encoded individually.
        """
        is_plain = np.array([bool(_PLAIN_WORD.fullmatch(word)) for word in words])
        plain_words = list(compress(words, is_plain))
        encoding = self.tokenizer.encode("".join(plain_words), add_special_tokens=False)
        char_to_word = np.repeat(
            np.flatnonzero(is_plain), [len(word) for word in plain_words]
        )
        ids = encoding.ids
        word_idx = char_to_word[[start for start, _ in encoding.offsets]].tolist()
        for index in np.flatnonzero(~is_plain).tolist():
            word_token_ids = self.tokenizer.encode(
                words[index], add_special_tokens=False
            ).ids
            ids += word_token_ids
            word_idx += [index] * len(word_token_ids)
        word_idx = np.array(word_idx, dtype=np.int64)
        return np.array(ids, dtype="<u4")[
            np.argsort(word_idx, kind="stable")
        ], np.bincount(word_idx, minlength=len(words))


def _find_word_boundaries(
    data: bytes, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of word boundaries, including 0 and the end, and a mask of those ending a sentence."""
    padded = np.frombuffer(b"\0" + data + b"\0\0", np.uint8)
    before = padded[:-2]
    current = padded[1:-1]
    after = padded[2:]
    # Split a whitespace run before its last character, unless the text ends there or a special token may follow.
    # Special tokens start with <, and Unicode spaces start with the UTF-8 lead byte C2, E1, E2 or E3.
    next_is_visible = (
        (after > 0x20)
        & (after != ord("<"))
        & (after != 0xC2)
        & ((after < 0xE1) | (after > 0xE3))
    )
    next_is_visible[text_ends - 1] = False
    is_boundary = ((current == ord(" ")) | (current == ord("\n"))) & next_is_visible
    is_boundary |= (
        ((current == ord(".")) | (current == ord(",")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    is_boundary[0] = True
    is_boundary[text_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries, np.isin(before[boundaries], list(b".!?\n")) | (
        current[boundaries] == ord("\n")
    )


def choose_cuts(positions: list[int], penalties: list[int], window: int) -> list[int]:
    """Return the window end positions that minimize the sum of padding and penalties.

    ``positions`` must increase from 0 to the stream length in steps of at most ``window``. Ending a window at ``j``
    after one ending at ``i`` costs ``cost[i] + window - (j - i) + penalty[j]``, so the best predecessor minimizes
    ``cost[i] + i`` within one window of ``j``. A monotonic queue tracks this sliding-window minimum.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, 0, 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        value, _, predecessors[index] = queue[0]
        value += window + penalties[index]
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))

    cuts, index = [], len(positions) - 1
    while index:
        cuts.append(positions[index])
        index = predecessors[index]
    return cuts[::-1]


def _choose_window_ends(
    stream: TokenStream, window: int, sentence_penalty: int, truncation_penalty: int
) -> np.ndarray:
    """Assign a penalty to each candidate split point and return the optimal window ends."""
    boundaries = np.sort(
        np.concatenate([[0], stream.sentence_ends, stream.document_ends])
    )
    # Sentences longer than 1/32 of a window may be split on a fine grid, which bounds the padding they can cause.
    grid = np.arange(0, len(stream.ids), max(1, window // 256))
    grid = grid[
        np.diff(boundaries)[np.searchsorted(boundaries, grid, side="right") - 1]
        > window // 32
    ]

    candidate_groups = [np.append(stream.document_ends, 0), stream.sentence_ends, grid]
    penalties = np.repeat(
        [0, sentence_penalty, truncation_penalty],
        [len(group) for group in candidate_groups],
    )
    positions, first_indices = np.unique(
        np.concatenate(candidate_groups), return_index=True
    )
    return np.array(
        choose_cuts(positions.tolist(), penalties[first_indices].tolist(), window)
    )


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch], encoder: WordEncoder, end_id: int
) -> Iterator[tuple[pa.Table, TokenStream]]:
    """Yield a shard's document keys (``shard``, ``doc_id``) and their token stream in size-bounded blocks."""
    key_batches, streams, n_tokens = [], [], 0
    for batch in batches:
        for span, texts in iter_text_batches(batch["text"]):
            ids, document_ends, sentence_ends = encoder.encode(texts, end_id)
            # Use take() to copy the keys; a slice would keep the batch's texts in memory.
            key_batches.append(
                batch.select(["shard", "doc_id"]).take(np.arange(span.start, span.stop))
            )
            streams.append((ids, document_ends + n_tokens, sentence_ends + n_tokens))
            n_tokens += len(ids)
            if n_tokens >= BLOCK_TOKENS:
                yield pa.Table.from_batches(key_batches), TokenStream(
                    *map(np.concatenate, zip(*streams))
                )
                key_batches, streams, n_tokens = [], [], 0
    if key_batches:
        yield pa.Table.from_batches(key_batches), TokenStream(
            *map(np.concatenate, zip(*streams))
        )


def _compute_shard_boundaries(documents: DataFrame) -> np.ndarray:
    """Return the ids that range-partition the documents into at most ``MAX_SHARDS`` shards of similar byte size."""
    row_bytes = coalesce(octet_length("text"), lit(0)) + 1
    total_bytes = documents.agg(F.sum(row_bytes)).first()[0] or 0
    n_shards = min(MAX_SHARDS, total_bytes // SHARD_BYTES)
    if n_shards < 2:
        return np.empty(0, dtype=np.int64)
    # Sample about SAMPLES_PER_SHARD rows per shard, with probability proportional to row size.
    sampled_docs = documents.where(
        pmod("row_hash", lit(total_bytes // (n_shards * SAMPLES_PER_SHARD))) < row_bytes
    )
    sampled_ids = np.sort(
        sampled_docs.select("sort_id", "row_hash")
        .distinct()
        .toArrow()["sort_id"]
        .to_numpy()
    )
    return sampled_ids[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD][: n_shards - 1]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    sentence_penalty: int = 16,
    truncation_penalty: int = 64,
) -> DataFrame:
    """Split ``documents`` (``doc_id``, ``text``) into pieces packed into sequences of at most ``window`` tokens.

    Each document is encoded with ``tokenizer_file``, a local ``tokenizers`` file, and terminated with ``end_id``.
    The penalties are the cost, in padding tokens, of splitting a document between sentences or within a sentence.
    Tokenizers that merge across whitespace are rejected.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``token_bytes`` (token ids
    as little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.
    Sequence ids increase in stream order but are not consecutive. A sequence's ``padded_length`` is ``window``
    unless its length is a power of two, in which case it can be batched unpadded with others of the same length.

    Null or empty text encodes to just ``end_id``, and long texts span as many sequences as needed. All rows are
    packed, including duplicates; rows with the same id are adjacent and null ids sort first. Other columns are
    ignored, and empty input produces no rows.
    """
    if window < 1 or min(sentence_penalty, truncation_penalty) < 0:
        raise ValueError(
            "The window must be positive and the penalties must not be negative."
        )
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder = WordEncoder(definition)
    expected_ids = encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encoder.encode([_PROBE_TEXT.encode()], end_id).ids.tolist() != [
        *expected_ids,
        end_id,
    ]:
        raise ValueError(f"{tokenizer_file} does not tokenize a text word by word.")
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    keyed_docs = documents.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("sort_id"),
        xxhash64("doc_id", "text").alias("row_hash"),
    )
    shard_boundaries = _compute_shard_boundaries(keyed_docs)

    @arrow_udf("int")
    def assign_shard(sort_id: pa.Array, row_hash: pa.Array) -> pa.Array:
        # A skewed id that spans multiple boundaries is distributed across those shards by row hash.
        first, last = (
            np.searchsorted(shard_boundaries, sort_id.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.array(first + row_hash.to_numpy() % (last - first + 1), pa.int32())

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = WordEncoder(
                broadcast_state.value["definition"]
            )
        n_sequences = 0
        for doc_keys, stream in _iter_token_blocks(
            batches, broadcast_state.value["encoder"], end_id
        ):
            window_offsets = np.append(
                0,
                _choose_window_ends(
                    stream, window, sentence_penalty, truncation_penalty
                ),
            )
            doc_offsets = np.append(0, stream.document_ends)
            piece_offsets = np.union1d(window_offsets, doc_offsets)
            sequence_indices = (
                np.searchsorted(window_offsets, piece_offsets[:-1], side="right") - 1
            )
            doc_indices = (
                np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
            )
            sequence_lengths = np.diff(window_offsets)[sequence_indices]
            buffers = [
                None,
                pa.py_buffer((4 * piece_offsets).astype(np.int32)),
                pa.py_buffer(stream.ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_keys["doc_id"].combine_chunks().take(doc_indices),
                    "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(piece_offsets),
                    "token_bytes": pa.Array.from_buffers(
                        pa.binary(), len(doc_indices), buffers
                    ),
                    "doc_tokens": np.diff(doc_offsets)[doc_indices],
                    "sequence_id": (doc_keys["shard"][0].as_py() << 32)
                    + n_sequences
                    + sequence_indices,
                    "offset": piece_offsets[:-1] - window_offsets[sequence_indices],
                    "padded_length": np.where(
                        np.bitwise_count(sequence_lengths) == 1,
                        sequence_lengths,
                        window,
                    ),
                }
            )
            n_sequences += len(window_offsets) - 1

    return (
        keyed_docs.withColumn("shard", assign_shard("sort_id", "row_hash"))
        .repartitionById(len(shard_boundaries) + 1, col("shard"))
        .sortWithinPartitions("sort_id", "row_hash")
        .select("shard", "doc_id", "text")
        .mapInArrow(pack_shard, PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int | None = None
) -> DataFrame:
    """Concatenate ``pack_documents`` pieces into training rows padded to ``padded_length``, or ``window`` if larger.

    Returns ``sequence_id``, ``token_bytes`` and ``piece_lengths``, which can be used to build an attention mask.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "token_bytes")))
    token_bytes = aggregate(
        "pieces.token_bytes", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    n_tokens = (
        col("padded_length")
        if window is None
        else greatest("padded_length", lit(window))
    )
    return (
        pieces.groupBy("sequence_id", "padded_length")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(
                token_bytes,
                (4 * n_tokens).cast("int"),
                lit(pad_id.to_bytes(4, "little")),
            ).alias("token_bytes"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token windows and return each piece with a checksum of its token ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    return pack_documents(documents, tokenizer_file, end_id=2).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )
