"""Test limb-split matrix multiplication and product quantization against Python's arbitrary-precision integers."""

import hashlib
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, reverse

from cellweave.llm import integer_vectors, vector_codes

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_codes(rows):
    """Run the job in pure Python and return (id, code, error, total label error, digest) rows."""
    rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    width = len(rows[0][1]) // 8
    codes, errors, components = [""] * len(rows), [0] * len(rows), []
    for start in range(0, 8 * width, width):
        subvectors = [
            [math.floor(4096 * x) for x in row[1][start : start + width]]
            for row in rows
        ]
        codebook = subvectors[:16]
        for iteration in range(7):
            nearest = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(subvector, entry)), index)
                    for index, entry in enumerate(codebook)
                )
                for subvector in subvectors
            ]
            for index in range(len(codebook) if iteration < 6 else 0):
                members = [
                    subvector
                    for subvector, (_, assigned) in zip(subvectors, nearest)
                    if assigned == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ] or codebook[index]
        codes = [f"{code}{index:02x}" for code, (_, index) in zip(codes, nearest)]
        errors = [error + distance for error, (distance, _) in zip(errors, nearest)]
        components += [str(x) for entry in codebook for x in entry]
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]


@settings(deadline=None)
@given(
    st.integers(0, 63), st.integers(0, 63), st.integers(0, 300), st.integers(0, 2**32)
)
def test_matmul_is_exact_modulo_64_bits(left_bits, right_bits, n_terms, seed):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-(2**bits), 2**bits, (4, n_terms))
        for bits in (left_bits, right_bits)
    )
    left[0], right[0], left[1] = 2**left_bits - 1, 2**right_bits - 1, -(2**left_bits)

    actual = integer_vectors.exact_matmul(left, right)

    assert (
        (actual.astype(object) - left.astype(object) @ right.astype(object).T) % 2**64
        == 0
    ).all()


def test_nearest_entry_is_exact_beyond_double_precision():
    subvector = np.array([[2**30 + 1, 2**30 + 3]])
    entries = subvector + np.array([[1, 1], [0, 1], [1, 0]])
    float_scores = (entries.astype(float) ** 2).sum(axis=1) - 2 * subvector.astype(
        float
    ) @ entries.T

    nearest, distance = vector_codes.find_nearest_entries(subvector, entries)

    assert float_scores.argmin() == 0
    assert (nearest.tolist(), distance.tolist()) == ([1], [1])


def test_nearest_entry_is_unaffected_by_distance_overflow():
    entries = np.array([[2**32], [5], [2**45]])

    nearest, distance = vector_codes.find_nearest_entries(
        np.array([[0], [2**46]]), entries
    )

    assert nearest.tolist() == [1, 2]
    assert distance[0] == 25 and distance[1] > vector_codes.MAX_ERROR


@pytest.mark.parametrize(
    ("n_rows", "center", "spread"),
    [(120, 0, 0.2), (120, 0, 0.0003), (120, 3e5, 40), (5, 0, 1)],
)
def test_codes_match_brute_force(spark, monkeypatch, tmp_path, n_rows, center, spread):
    monkeypatch.setattr(vector_codes, "SLICE_VECTORS", 7)
    vectors = (
        np.random.default_rng(n_rows)
        .normal(center, spread, (n_rows, 16))
        .astype(np.float32)
        .tolist()
    )
    vectors[3] = vectors[1]
    rows = [
        (3 * i - 9, vector, None if i % 5 == 0 else i % 3)
        for i, vector in enumerate(vectors)
    ]
    rows += [
        rows[-1],
        *(
            (-20 - i, invalid, 1)
            for i, invalid in enumerate([None, [None] * 16, [math.nan], [-math.inf]])
        ),
    ]
    spark.createDataFrame(rows, VECTOR_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )

    result_df = vector_codes.compressed_embeddings(spark, str(tmp_path))

    assert sorted(result_df.collect()) == brute_force_codes(rows)


def test_sample_embedding_codes_match_brute_force_and_sql(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")

    actual = sorted(vector_codes.compressed_embeddings(spark, data_dir).collect())

    assert (
        actual
        == brute_force_codes(rows)
        == sorted(conn.sql(vector_codes.PRODUCT_CODES_SQL).fetchall())
    )


def test_round_trip_matches_reported_error_and_preserves_invalid_rows(spark):
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(
            np.random.default_rng(2).normal(size=(60, 7)).tolist()
        )
    ]
    rows += [
        (None, [0.5] * 7, None),
        (70, None, 0),
        (71, [], 0),
        (72, [1.0] * 9_000, 0),
        (73, [None] * 7, 0),
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        {"code": lit("x"), "term": lit(1)}
    )

    codebooks = vector_codes.train_codebooks(
        vectors_df, n_parts=3, n_entries=4, rounds=2, scale=64
    )
    actual = vector_codes.decode_vectors(
        vector_codes.encode_vectors(vectors_df, codebooks), codebooks
    ).collect()

    assert len(actual) == len(rows)
    for row in actual:
        if row.vec_id in range(70, 74):
            assert (row.code, row.error, row.decoded, row.term) == (None, None, None, 1)
        else:
            assert row.error == sum(
                (math.floor(64 * x) - 64 * y) ** 2
                for x, y in zip(row.embedding, row.decoded)
            )


def test_empty_table_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )

    result_df = vector_codes.compressed_embeddings(spark, str(tmp_path))

    assert result_df.collect() == []
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "bigint",
        "string",
    ]


@pytest.mark.parametrize("n_vectors", [0, 40])
def test_reloaded_codebooks_encode_new_vectors_identically(spark, tmp_path, n_vectors):
    values = np.random.default_rng(3).normal(size=(60, 10)).tolist()
    vectors_df = spark.createDataFrame(
        list(enumerate(values)), "vec_id long, embedding array<double>"
    )
    trained = vector_codes.train_codebooks(
        vectors_df.filter(vectors_df["vec_id"] < n_vectors),
        n_parts=4,
        rounds=1,
        scale=99,
    )

    vector_codes.save_codebooks(spark, trained, f"{tmp_path}/codebooks")
    loaded = vector_codes.load_codebooks(
        spark, f"{tmp_path}/codebooks", trained.digest()
    )

    assert np.array_equal(loaded.entries, trained.entries) and loaded[1:] == trained[1:]
    before, after = (
        sorted(vector_codes.encode_vectors(vectors_df, codebooks).collect())
        for codebooks in (trained, loaded)
    )
    assert before == after


def test_load_rejects_mismatched_or_corrupted_codebooks(spark, tmp_path):
    codebooks = vector_codes.Codebooks(
        np.arange(12).reshape(2, 3, 2), dimensions=4, scale=10
    )
    vector_codes.save_codebooks(spark, codebooks, f"{tmp_path}/saved")
    saved_df = spark.read.parquet(f"{tmp_path}/saved")
    # Write deliberately corrupted copies.
    saved_df.withColumn("components", reverse("components")).write.parquet(
        f"{tmp_path}/altered"
    )
    saved_df.union(saved_df).write.parquet(f"{tmp_path}/doubled")

    with pytest.raises(ValueError, match="digest"):
        vector_codes.load_codebooks(spark, f"{tmp_path}/saved", digest="0" * 64)
    with pytest.raises(ValueError, match="digest"):
        vector_codes.load_codebooks(spark, f"{tmp_path}/altered")
    with pytest.raises(ValueError, match="exactly one"):
        vector_codes.load_codebooks(spark, f"{tmp_path}/doubled")
