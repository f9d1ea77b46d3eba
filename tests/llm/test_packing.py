"""Test sequence packing against full-text tokenization and a brute-force search over cut points."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cellweave.llm import packing
from tests.llm.texts import DOCUMENT_SCHEMA, generate_words

EDGE_CASE_FRAGMENTS = [
    *"aZé字1 .,!'\n\t\r\0\x1c ́ 　Σİ😀",
    "'s",
    "<|endoftext|>",
    " word",
]


def get_tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return packing.WordEncoder(
        Tokenizer.from_file(get_tokenizer_path(request.param)).to_str()
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(texts=["\n\n", "a\n\n<|endoftext|>"])
def test_cached_encoding_matches_full_text_tokenization(encoder, texts):
    stream = encoder.encode([text.encode() for text in texts], end_id=2)

    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        ids.tolist() for ids in np.split(stream.ids, stream.document_ends[:-1])
    ] == expected


def test_batch_tokenization_assigns_correct_ids_to_uncached_words_in_any_script(
    encoder,
):
    # Generate words from random letters, including some that Unicode normalization composes, decomposes or expands.
    rng = random.Random(4)
    letters = [
        chr(codepoint) for codepoint in range(0x20000) if chr(codepoint).isalpha()
    ]
    alphabets = ["etaoinSH", "aİΣǅ\u0958\u212b\u1100\u1161", "ast1²-'?!<", letters]
    raw_words = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 6)))
        for _ in range(20_000)
    ]
    words = [rng.choice(" \n") + word for word in raw_words]

    # The second text reads the cached words in reverse order, exposing any token ID assigned to an adjacent word.
    for text in ("".join(words), "".join(reversed(words))):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text.encode()], end_id=2).ids.tolist() == [*expected, 2]


def test_sentences_end_after_periods_and_at_line_breaks(encoder):
    stream = encoder.encode([b"", b"one two. three\nfour"], end_id=2)

    assert stream.sentence_ends.tolist() == [4, 5]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 14])),
        min_size=1,
        max_size=9,
    )
)
def test_cut_cost_matches_brute_force_minimum(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(cuts):
        fits_window = all(end - start <= 10 for start, end in pairwise([0, *cuts]))
        return (
            10 * len(cuts) - cuts[-1] + sum(penalties[cut] for cut in cuts)
            if fits_window
            else np.inf
        )

    cuts = packing.choose_cuts(positions, list(penalties.values()), 10)

    candidates = (
        [*inner, positions[-1]]
        for size in range(len(steps))
        for inner in combinations(positions[1:-1], size)
    )
    assert cuts[-1] == positions[-1]
    assert cost(cuts) == min(map(cost, candidates))


def test_packed_pieces_reconstruct_ordered_token_stream(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 60_000)
    monkeypatch.setattr(packing, "MAX_CACHED_WORDS", 50)
    rng = random.Random(1)
    rows = [
        (
            10**15 * doc_id,
            ". ".join(
                " ".join(generate_words(rng, 3)) for _ in range(rng.randint(1, 70))
            ),
        )
        for doc_id in range(-100, 100)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " ".join(generate_words(rng, 9_000))),
        (4, "x" * 5_000),
    ]
    rows += [(None, "no id"), (5, "again"), (5, "again")]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"shard": lit("x"), "start": lit(-1)}
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())

    packed = packing.pack_documents(
        documents, get_tokenizer_path(), end_id=2, window=512
    )
    pieces = sorted(
        packed.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    expected = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, position, token, len(ids)) for position, token in enumerate(ids)
        ]
    assert expected == [
        (piece.doc_id, position, token, piece.doc_tokens)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_bytes, "<u4").tolist(), piece.start
        )
    ]
    sequences = defaultdict(bytes)
    for piece in pieces:
        assert (4 * piece.offset, 4 * piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.token_bytes),
        )
        sequences[piece.sequence_id] += piece.token_bytes
    assert max(map(len, sequences.values())) <= 4 * 512
    assert len(expected) >= 0.97 * 512 * len(sequences)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1

    repacked = packing.pack_documents(
        documents.repartition(3), get_tokenizer_path(), end_id=2, window=512
    )
    padded = packing.build_padded_sequences(repacked, pad_id=0, window=512).collect()
    assert {row.sequence_id: row.token_bytes for row in padded} == {
        sequence_id: ids.ljust(4 * 512, b"\0") for sequence_id, ids in sequences.items()
    }


def test_cuts_at_document_boundary_when_no_extra_window_is_needed(spark):
    documents = spark.createDataFrame(
        [(doc_id, "a. b. c") for doc_id in range(3)], DOCUMENT_SCHEMA
    )

    pieces = packing.pack_documents(
        documents, get_tokenizer_path(), end_id=2, window=16
    ).collect()

    assert [(piece.sequence_id, piece.length) for piece in pieces] == [
        (0, 6),
        (0, 6),
        (1, 6),
    ]


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    documents = spark.createDataFrame(
        [(1, "a b c d e f g h"), (2, "a b c")], DOCUMENT_SCHEMA
    )

    pieces = packing.pack_documents(
        documents, get_tokenizer_path(), end_id=2, window=12
    )

    padded = (
        packing.build_padded_sequences(pieces, pad_id=0)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.piece_lengths, len(row.token_bytes) // 4) for row in padded] == [
        ([9], 12),
        ([4], 4),
    ]


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(7, None)], [(7, 0, 1, zlib.crc32(b"\2\0\0\0"), 1, 0, 0, 1)])],
)
def test_packed_documents_handles_empty_input_and_null_text(
    spark, tmp_path, rows, expected
):
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert packing.packed_documents(spark, str(tmp_path)).collect() == expected
