"""Product quantization in exact integer arithmetic, compressing each vector to one byte per subvector.

Vectors are split into equal-length subvectors, and a codebook is trained for each subspace with k-means (Lloyd's
algorithm). Distances use limb-split matrix products and ties go to the lowest centroid index, so codebooks and codes
are bit-identical on any machine and with any partitioning. Each iteration is one scan in which tasks compute partial
sums over their own vectors; only these codebook-sized sums are shuffled, and no sampling is used.
"""

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, lower, mode, size, struct, when

from cellweave.functions.storage import ensure_checkpoint_dir
from cellweave.llm.hot_groups import with_group_totals
from cellweave.llm.integer_vectors import (
    exact_matmul,
    quantize_vectors,
    is_finite_vector,
)

MAX_ENTRIES = 256
# Codebooks are serialized with every task, so cap their size at 32 MB.
MAX_CODEBOOK_VALUES = 2**22
SLICE_VECTORS = 4096
OVERFLOW_DISTANCE = np.iinfo(np.uint64).max
MAX_ERROR = np.iinfo(np.int64).max

# DuckDB equivalent of compressed_embeddings, assuming unique ids and vectors of equal length.
PRODUCT_CODES_SQL = """
WITH RECURSIVE components AS (
    SELECT
        vec_id, label, place, place // (LEN(embedding) // 8) AS part,
        FLOOR(4096 * embedding[place + 1]::DOUBLE)::BIGINT AS x
    FROM embeddings, UNNEST(RANGE(LEN(embedding))) AS places(place)
    WHERE LEN(LIST_FILTER(embedding, lambda value: ISFINITE(value))) = LEN(embedding)
),
books AS (
    SELECT 0 AS n_fits, DENSE_RANK() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS center
    FROM components
    QUALIFY entry < 16
    UNION ALL (
        WITH nearest AS (
            SELECT vec_id, part, entry FROM components JOIN books USING (place) GROUP BY vec_id, part, entry
            QUALIFY ROW_NUMBER() OVER (PARTITION BY vec_id, part ORDER BY SUM((x - center) * (x - center)), entry) = 1
        ),
        means AS (
            SELECT entry, place, FLOOR(SUM(x) / COUNT(*))::BIGINT AS mean
            FROM components JOIN nearest USING (vec_id, part)
            GROUP BY ALL
        )
        SELECT n_fits + 1, entry, place, COALESCE(mean, center) FROM books LEFT JOIN means USING (entry, place)
        WHERE n_fits < 6
    )
),
fitted AS (
    SELECT * FROM books WHERE n_fits = 6
),
assigned AS (
    SELECT vec_id, label, part, entry, SUM((x - center) * (x - center)) AS distance
    FROM components JOIN fitted USING (place)
    GROUP BY vec_id, label, part, entry
    QUALIFY ROW_NUMBER() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT
    vec_id,
    STRING_AGG(PRINTF('%02x', entry), '' ORDER BY part) AS code,
    SUM(distance)::BIGINT AS error,
    (SUM(SUM(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (
        SELECT SHA256(STRING_AGG(center::TEXT, ',' ORDER BY part, entry, place))
        FROM fitted JOIN (SELECT DISTINCT place, part FROM components) USING (place)
    ) AS codebooks_sha256
FROM assigned
GROUP BY vec_id, label
"""


class Codebooks(NamedTuple):
    """Per-subspace centroids for vectors of ``dimensions`` components scaled by ``scale``."""

    entries: np.ndarray  # Axes: subspace, centroid, subvector component
    dimensions: int
    scale: int

    def fits(self, embedding: str) -> Column:
        """Check whether a vector can be encoded: it is finite and matches the dimensions of non-empty codebooks."""
        return (
            is_finite_vector(embedding)
            & (size(embedding) == self.dimensions)
            & lit(self.entries.size > 0)
        )

    def cut(self, embeddings: pa.Array) -> np.ndarray:
        """Quantize and split vectors into a (subspace, vector, component) array, zero-padding to split evenly."""
        n_parts, _, subvector_dim = self.entries.shape
        matrix = quantize_vectors(embeddings, self.dimensions, self.scale)
        padded = np.pad(
            matrix, [(0, 0), (0, n_parts * subvector_dim - self.dimensions)]
        )
        return np.ascontiguousarray(
            padded.reshape(len(matrix), n_parts, subvector_dim).swapaxes(0, 1)
        )

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components, which links stored codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def find_nearest_entries(
    subvectors: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each subvector's nearest centroid in ``entries`` and its exact squared distance as uint64.

    Ties go to the lowest index. The three terms of a distance may each overflow, but their sum is still correct as
    long as the distance itself fits.
    """
    squared_norms = (subvectors * subvectors).sum(axis=1)[:, None] + (
        entries * entries
    ).sum(axis=1)
    distances = (squared_norms - 2 * exact_matmul(subvectors, entries)).view(np.uint64)
    max_abs_diff = int(np.abs(subvectors).max(initial=0)) + int(np.abs(entries).max())
    if subvectors.shape[1] * max_abs_diff**2 > MAX_ERROR:
        approx_distances = np.column_stack(
            [
                ((subvectors - entry).astype(np.float64) ** 2).sum(axis=1)
                for entry in entries
            ]
        )
        distances[approx_distances > 1.5 * MAX_ERROR] = OVERFLOW_DISTANCE
        # If all of a row's distances overflow 64 bits, find the nearest centroid with arbitrary-precision integers.
        for row in np.flatnonzero((distances == OVERFLOW_DISTANCE).all(axis=1)):
            distances[
                row,
                ((subvectors[row] - entries).astype(object) ** 2).sum(axis=1).argmin(),
            ] -= 1
    return distances.argmin(axis=1), distances.min(axis=1)


def _update_codebooks(embeddings: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration, setting each centroid to its cluster's floored mean unless the cluster is empty."""
    n_parts, n_entries, subvector_dim = codebooks.entries.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Accumulate in arbitrary-precision integers. The last axis holds the component sums followed by the count.
        totals = np.zeros((n_parts, n_entries, subvector_dim + 1), dtype=object)
        for batch in batches:
            for start in range(0, len(batch), SLICE_VECTORS):
                for subspace, subvectors in enumerate(
                    codebooks.cut(batch["embedding"].slice(start, SLICE_VECTORS))
                ):
                    nearest, _ = find_nearest_entries(
                        subvectors, codebooks.entries[subspace]
                    )
                    membership = (nearest == np.arange(n_entries)[:, None]).astype(
                        np.int64
                    )
                    sums = np.column_stack(
                        [exact_matmul(membership, subvectors.T), membership.sum(axis=1)]
                    )
                    totals[subspace] += sums.astype(object)
        partial_sums = pa.array(totals.ravel().tolist(), pa.decimal128(38))
        yield pa.record_batch({"place": np.arange(totals.size), "term": partial_sums})

    summed = (
        embeddings.mapInArrow(sum_partition, "place long, term decimal(38, 0)")
        .groupBy("place")
        .sum("term")
        .toArrow()
    )
    totals = np.array(
        [int(total) for total in summed.sort_by("place")[1].to_pylist()], dtype=object
    )
    sums, counts = np.split(
        totals.reshape(n_parts, n_entries, subvector_dim + 1), [subvector_dim], axis=2
    )
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return codebooks._replace(entries=means.astype(np.int64))


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train codebooks on all ``vectors`` (vec_id, embedding), initializing centroids from those with the smallest ids.

    Each component x is quantized to floor(scale * x). Vectors are excluded if they are null, empty, contain a
    non-finite value, or differ from the most common length (the shorter one on ties). Duplicate rows are each
    counted, and null ids sort last. With fewer vectors than ``n_entries``, each codebook has one centroid per vector;
    empty input gives empty codebooks. Other columns are ignored.
    """
    if min(n_parts, scale) < 1 or not 1 <= n_entries <= MAX_ENTRIES:
        raise ValueError(
            f"n_parts and scale must be positive, and n_entries from 1 to {MAX_ENTRIES}."
        )
    valid_vectors = vectors.select("vec_id", "embedding").filter(
        is_finite_vector("embedding") & (size("embedding") > 0)
    )
    dimensions = (
        valid_vectors.agg(mode(size("embedding"), deterministic=True)).first()[0] or 0
    )
    if n_entries * dimensions > MAX_CODEBOOK_VALUES:
        raise ValueError(f"Codebooks may hold at most {MAX_CODEBOOK_VALUES} values.")
    codebooks = Codebooks(
        np.zeros((n_parts, 0, math.ceil(dimensions / n_parts)), dtype=np.int64),
        dimensions,
        scale,
    )
    if not dimensions:
        return codebooks

    valid_vectors = valid_vectors.filter(size("embedding") == dimensions)
    seed_vectors = (
        valid_vectors.orderBy(col("vec_id").asc_nulls_last(), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    codebooks = codebooks._replace(
        entries=codebooks.cut(seed_vectors["embedding"].combine_chunks())
    )
    for _ in range(rounds):
        codebooks = _update_codebooks(valid_vectors.select("embedding"), codebooks)
    return codebooks


def save_codebooks(spark: SparkSession, codebooks: Codebooks, folder: str) -> None:
    """Write codebooks to a new ``folder`` so later jobs can encode new vectors consistently and decode stored codes."""
    row = {
        "shape": [list(codebooks.entries.shape)],
        "components": [codebooks.entries.ravel()],
        "dimensions": [codebooks.dimensions],
        "scale": [codebooks.scale],
        "sha256": [codebooks.digest()],
    }
    spark.createDataFrame(pa.table(row)).write.parquet(folder)


def load_codebooks(
    spark: SparkSession, folder: str, digest: str | None = None
) -> Codebooks:
    """Load saved codebooks and validate them against their stored digest and, if given, the expected ``digest``.

    Decoding with the wrong codebooks succeeds when the code length matches, so a mismatch would otherwise be silent.
    """
    saved = spark.read.parquet(folder).limit(2).toArrow()
    if len(saved) != 1:
        raise ValueError(f"{folder} does not hold exactly one set of codebooks.")
    entries = (
        saved["components"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(saved["shape"][0].as_py())
    )
    codebooks = Codebooks(
        entries, saved["dimensions"][0].as_py(), saved["scale"][0].as_py()
    )
    actual = codebooks.digest()
    for expected in (saved["sha256"][0].as_py(), digest or actual):
        if actual != expected:
            raise ValueError(
                f"The codebooks in {folder} have the digest {actual}, not {expected}."
            )
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code``, each subvector's nearest centroid index as one byte, and ``error``, the total squared distance.

    All rows are kept and no shuffle is needed; both values are null if the codebooks cannot encode ``embedding``. Ties
    go to the lowest index. Existing ``code`` and ``error`` columns are replaced and other columns pass through. A
    squared error that overflows 64 bits raises an exception instead of wrapping around.
    """

    @arrow_udf("code binary, error long")
    def encode(embeddings: pa.Array) -> pa.Array:
        is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False)
        non_null = embeddings.drop_null()
        codes = np.empty((len(non_null), len(codebooks.entries)), dtype=np.uint8)
        errors = np.zeros(len(non_null), dtype=np.uint64)
        for start in range(0, len(non_null), SLICE_VECTORS):
            rows = slice(start, start + SLICE_VECTORS)
            for subspace, subvectors in enumerate(codebooks.cut(non_null[rows])):
                codes[rows, subspace], distances = find_nearest_entries(
                    subvectors, codebooks.entries[subspace]
                )
                if (distances > MAX_ERROR - errors[rows]).any():
                    raise OverflowError(
                        "A vector's squared error exceeds 64 bits; choose a smaller scale."
                    )
                errors[rows] += distances
        packed = pa.Array.from_buffers(
            pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes.tobytes())]
        )
        encoded = pa.StructArray.from_arrays(
            [packed.cast(pa.binary()), errors.view(np.int64)], ["code", "error"]
        )
        return encoded.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    encoded = encode(when(codebooks.fits("embedding"), col("embedding")))
    return vectors.withColumns({"code": encoded["code"], "error": encoded["error"]})


def decode_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace ``decoded``, the vector reconstructed from ``code`` in its original units. Nulls stay null."""

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        n_parts, _, subvector_dim = codebooks.entries.shape
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        centroid_ids = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, n_parts)
        padded = codebooks.entries[np.arange(n_parts), centroid_ids].reshape(
            len(centroid_ids), n_parts * subvector_dim
        )
        offsets = np.append(0, is_valid.cumsum() * codebooks.dimensions).astype(
            np.int32
        )
        values = padded[:, : codebooks.dimensions].ravel() / codebooks.scale
        return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

    return encoded.withColumn("decoded", decode("code"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite embedding's hex code, its squared error and the total error for its label.

    Rows with a null label are aggregated as one group. The digest identifies the codebooks used for encoding.
    """
    ensure_checkpoint_dir(spark)
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")

    codebooks = train_codebooks(embeddings)
    encoded = encode_vectors(
        embeddings.filter(is_finite_vector("embedding")), codebooks
    )
    # Wrap the label in a struct to make it a null-safe key.
    encoded = encoded.select(
        "vec_id", "code", "error", struct("label").alias("label")
    ).checkpoint()
    return with_group_totals(
        encoded, ["label"], "vec_id", label_error=(F.sum, "error")
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )
