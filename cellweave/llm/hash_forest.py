"""Approximate maximum inner product search with an LSH Forest of hash-prefix trees.

Each tree hashes a vector to 32 sign bits and stores the hashes in a sorted array, so hashes that share a prefix
form a contiguous range. A query starts at its longest matching prefix in any tree, then shortens the prefix in all
trees at once and scores the new candidates. It stops once any vector as close as its k-th best would have been
found with high probability, so recall holds on any data and hard queries simply scan wider ranges.

A few extra sign bits, the route, partition vectors into bounded-size shards, whose forests are built once and stored.
A query first searches a shard on its own route. Its k-th score there bounds the Hamming distance to the route of
any better vector, which limits both the shards it probes next and how far it shortens the prefix in them.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from cellweave.functions.counts import broadcast_if_small
from cellweave.functions.storage import materialize
from cellweave.llm.integer_vectors import is_finite_vector
from cellweave.llm.words import concat_ranges

HASH_BITS = 32
ASCENT_BITS = 4
MAX_ROUTE_BITS = 22
# Well under 2^16, so a row index within a shard fits in two bytes.
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 8_192
QUERY_BATCH_SIZE = 64
ROUTE_KEYS = ["dimensions", "route"]
SHARD_KEYS = [*ROUTE_KEYS, "part"]


class ForestIndex(NamedTuple):
    """Materialized ``shards`` of vectors with their forests, and the shard count (``n_parts``) of each route."""

    shards: DataFrame
    routes: DataFrame
    route_bits: int
    radius: float  # maximum vector norm
    max_k: int
    seed: int


class HashForest:
    """LSH Forest over one shard's vectors, built from scratch or restored from its serialized ``packed`` form."""

    def __init__(
        self,
        vectors: np.ndarray,
        trees: int,
        seed: int,
        packed: tuple[bytes, bytes] | None = None,
    ):
        self.vectors, self.n_scored = vectors, 0
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1] + 1, HASH_BITS), np.float32
        )
        norms = np.linalg.norm(vectors, axis=1)
        self.radius = norms.max()
        if packed is None:
            # An extra coordinate gives all vectors the same norm, so a smaller angle means a larger inner product.
            hashes = self._hash(
                np.column_stack(
                    [vectors / self.radius, np.sqrt(1 - (norms / self.radius) ** 2)]
                )
            )
            packed = (
                np.sort(hashes, axis=1).tobytes(),
                np.argsort(hashes, axis=1).astype(np.uint16).tobytes(),
            )
        self.packed = packed
        self.rows = np.frombuffer(packed[1], np.uint16)
        # Prefix each hash with its tree index so that all trees share one sorted array.
        self.keys = self._keyed(
            np.frombuffer(packed[0], np.uint32).reshape(trees, -1)
        ).ravel()

    def _hash(self, points: np.ndarray) -> np.ndarray:
        points = points.astype(np.float32)
        return np.array(
            [np.packbits(points @ planes > 0).view(np.uint32) for planes in self.planes]
        )

    @staticmethod
    def _keyed(strings: np.ndarray) -> np.ndarray:
        return np.arange(len(strings))[:, None] << HASH_BITS | strings

    def _safe_prefix(self, cosines: np.ndarray, miss_rate: float) -> np.ndarray:
        """Return the longest prefix length that meets ``miss_rate`` for a vector at each cosine similarity."""
        per_tree_recall = 1 - miss_rate ** (1 / len(self.planes))
        return (
            (math.log(per_tree_recall) / np.log(_bit_collision_probability(cosines)))
            .clip(0, HASH_BITS)
            .astype(np.int64)
        )

    def search(
        self,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        miss_rate: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, rows and scores of each query's top ``k`` non-self matches reaching ``min_scores``."""
        norms = np.linalg.norm(queries, axis=1)
        min_scores = min_scores.copy()
        query_keys = self._keyed(
            self._hash(np.pad(queries / norms[:, None], [(0, 0), (0, 1)]))
        ).T
        low = np.searchsorted(self.keys, query_keys)
        high = low.copy()
        # The longest prefix match is adjacent to the query key's insertion point.
        xor_distances = np.minimum(
            *(query_keys ^ self.keys.take(side, mode="clip") for side in (low - 1, low))
        )
        prefix_len = np.maximum(
            HASH_BITS - np.frexp(xor_distances.min(axis=1))[1], 0
        ).astype(np.int64)
        prefix_len = np.where(
            min_scores > -np.inf,
            self._safe_prefix(min_scores / norms / self.radius, miss_rate),
            prefix_len,
        )

        is_unseen = np.arange(len(self.vectors)) != excluded_rows[:, None]
        active = np.arange(len(queries))
        top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        while len(active):
            suffix_mask = (1 << HASH_BITS - prefix_len[active, None]) - 1
            new_low = np.searchsorted(self.keys, query_keys[active] & ~suffix_mask)
            new_high = np.searchsorted(
                self.keys, query_keys[active] | suffix_mask, side="right"
            )
            starts = np.hstack([new_low, high[active]])
            sizes = np.hstack([low[active], new_high]) - starts
            low[active], high[active] = new_low, new_high

            is_candidate = np.zeros((len(active), len(self.vectors)), dtype=bool)
            row_offsets = np.repeat(
                np.arange(len(active)) * len(self.vectors), sizes.sum(axis=1)
            )
            is_candidate.ravel()[
                row_offsets + self.rows[concat_ranges(starts.ravel(), sizes.ravel())]
            ] = True
            is_candidate &= is_unseen[active]
            is_unseen[active] ^= is_candidate
            self.n_scored += np.count_nonzero(is_candidate)

            # Prefilter candidates with a matrix product, then rescore with einsum, which sums every pair in the
            # same order so that identical vectors tie exactly.
            rows = np.flatnonzero(is_candidate.any(axis=0))
            cutoffs = min_scores[active] - 1e-9 * self.radius * norms[active]
            active_idx, row_idx = np.nonzero(
                is_candidate[:, rows]
                & (queries[active] @ self.vectors[rows].T >= cutoffs[:, None])
            )
            query, row = active[active_idx], rows[row_idx]
            matches = (
                query,
                row,
                np.einsum("ij,ij->i", queries[query], self.vectors[row]),
            )
            query, row, score = map(np.append, top_k, matches)
            order = np.lexsort((row, -score, query))
            rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            top_k = tuple(values[order[rank < k]] for values in (query, row, score))
            min_scores[query[order[rank == k - 1]]] = score[order[rank == k - 1]]

            safe_len = self._safe_prefix(min_scores / norms / self.radius, miss_rate)
            active = active[prefix_len[active] > safe_len[active]]
            prefix_len = np.maximum(prefix_len - ASCENT_BITS, safe_len)
        return top_k


def _bit_collision_probability(cosines: np.ndarray) -> np.ndarray:
    """Return the probability that two vectors fall on the same side of a random hyperplane, clipped to (0, 1)."""
    return (1 - np.arccos(cosines.clip(-1, 1)) / np.pi).clip(1e-300, 1 - 1e-12)


def _group_by_dimensions(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and embedding matrix for each distinct dimensionality."""
    sizes = embeddings.value_lengths().to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, embeddings.take(rows).flatten().to_numpy().astype(
            np.float64
        ).reshape(len(rows), size)


def _assign_routes(vectors: DataFrame, route_bits: int, seed: int) -> DataFrame:
    """Drop null, zero and non-finite vectors, deduplicate by id, and add ``dimensions``, ``route`` and ``length``."""

    @arrow_udf("route long, length double")
    def compute_route_and_norm(embeddings: pa.Array) -> pa.Array:
        routes = np.empty(len(embeddings), dtype=np.int64)
        norms = np.empty(len(embeddings))
        for rows, matrix in _group_by_dimensions(embeddings):
            planes = np.random.default_rng([seed, 1]).standard_normal(
                (matrix.shape[1], route_bits)
            )
            routes[rows] = (matrix @ planes > 0) @ (1 << np.arange(route_bits))
            norms[rows] = np.linalg.norm(matrix, axis=1)
        return pa.StructArray.from_arrays([routes, norms], ["route", "length"])

    is_valid = is_finite_vector("embedding") & exists(
        "embedding", lambda value: value != 0
    )
    return materialize(
        vectors.where(col("vec_id").isNotNull() & is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("place", compute_route_and_norm("embedding"))
        .select(
            "vec_id", "embedding", F.size("embedding").alias("dimensions"), "place.*"
        )
    )


def _shard_part_column() -> Column:
    return pmod(xxhash64("vec_id"), col("n_parts"))


def build_index(
    vectors: DataFrame, max_k: int = 20, trees: int = 64, seed: int = 0
) -> ForestIndex:
    """Index ``vectors`` for searches of up to ``max_k`` neighbors. See ``search_forest`` for invalid-row handling."""
    route_bits = min((vectors.count() // SHARD_VECTORS).bit_length(), MAX_ROUTE_BITS)
    routed = _assign_routes(vectors, route_bits, seed)
    routes = materialize(
        routed.groupBy(*ROUTE_KEYS).agg(
            ceil(count("*") / SHARD_VECTORS).alias("n_parts"),
            F.max("length").alias("longest"),
        )
    )
    n_shards, radius = routes.agg(F.sum("n_parts"), F.max("longest")).first()
    routes = broadcast_if_small(routes.drop("longest"))

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        embeddings = shard["embedding"].combine_chunks()
        ((_, matrix),) = _group_by_dimensions(embeddings)
        # Among duplicate vectors only the smallest ids can ever be returned, so the rest need not be indexed.
        duplicate_rank = pd.Series([row.tobytes() for row in matrix]).pipe(
            lambda rows: rows.groupby(rows).cumcount()
        )
        indexed_rows = np.flatnonzero(duplicate_rank <= max_k)
        hashes, rows = HashForest(matrix[indexed_rows], trees, seed).packed
        ids = shard["vec_id"].to_numpy()[indexed_rows]
        values = embeddings.take(indexed_rows).flatten().to_numpy()
        forest = {"ids": [ids], "values": [values], "strings": [hashes], "rows": [rows]}
        return pa.table({name: shard[name][:1] for name in SHARD_KEYS} | forest)

    values_type = dict(routed.dtypes)["embedding"]
    schema = f"dimensions int, route long, part long, ids array<long>, values {values_type}, strings binary, rows binary"
    partitioned = (
        routed.join(routes, ROUTE_KEYS)
        .withColumn("part", _shard_part_column())
        .repartition(2 * (n_shards or 1), *SHARD_KEYS)
    )
    shards = materialize(
        partitioned.groupBy(*SHARD_KEYS).applyInArrow(build_shard, schema)
    )
    return ForestIndex(shards, routes, route_bits, radius or 1.0, max_k, seed)


def _search_shards(
    index: ForestIndex, probes: DataFrame, k: int, miss_rate: float, tally: Accumulator
) -> DataFrame:
    """Return the top ``k`` matches scoring at least ``floor`` for each query-shard pair in ``probes``."""
    seed = index.seed

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        ids = shard["ids"][0].values.to_numpy()
        matrix = (
            shard["values"][0]
            .values.to_numpy()
            .astype(np.float64)
            .reshape(len(ids), -1)
        )
        packed = shard["strings"][0].as_py(), shard["rows"][0].as_py()
        forest = HashForest(matrix, len(packed[0]) // (4 * len(ids)), seed, packed)
        results = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        ]
        for batch in block.combine_chunks().to_batches(QUERY_BATCH_SIZE):
            query_ids = batch["vec_id"].to_numpy()
            excluded_rows = np.where(
                np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
            )
            for _, queries in _group_by_dimensions(batch["embedding"]):
                query, row, score = forest.search(
                    queries, excluded_rows, batch["floor"].to_numpy(), k, miss_rate
                )
                results.append(
                    pa.table(
                        {
                            "query_id": query_ids[query],
                            "vec_id": ids[row],
                            "score": score,
                        }
                    )
                )
        tally.add(int(forest.n_scored))
        return pa.concat_tables(results)

    block_counts = materialize(
        probes.groupBy(*SHARD_KEYS).agg(
            ceil(count("*") / BLOCK_QUERIES).alias("n_blocks")
        )
    )
    block_counts = broadcast_if_small(block_counts)
    blocks = probes.join(block_counts, SHARD_KEYS).withColumn(
        "block", pmod(F.hash("vec_id"), col("n_blocks"))
    )
    replicas = index.shards.join(block_counts, SHARD_KEYS)
    replicas = replicas.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    ).drop("n_blocks")

    # Blocks are small but compute-heavy, so set the task count explicitly rather than leaving it to AQE.
    n_tasks = min(2 * (block_counts.agg(F.sum("n_blocks")).first()[0] or 1), 1 << 20)
    blocks, replicas = (
        df.repartition(n_tasks, *SHARD_KEYS, "block").groupBy(*SHARD_KEYS, "block")
        for df in (blocks, replicas)
    )
    return blocks.cogroup(replicas).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )


def _select_probe_routes(
    queries: DataFrame, index: ForestIndex, max_flips: int, miss_rate: float
) -> DataFrame:
    """Explode each query to the routes within ``max_flips`` bits likely to hold any vector scoring above ``floor``."""
    n_bits = index.route_bits

    @arrow_udf("long")
    def compute_probe_radius(cosines: pa.Array) -> pa.Array:
        p_match = _bit_collision_probability(cosines.to_numpy())[:, None]
        flips = np.arange(n_bits)
        pmf = (
            np.array([math.comb(n_bits, n) for n in flips])
            * (1 - p_match) ** flips
            * p_match ** (n_bits - flips)
        )
        return pa.array(
            (pmf.cumsum(axis=1) < 1 - miss_rate).sum(axis=1).clip(max=max_flips)
        )

    # For each bit, a route still below its flip limit also emits a copy with that bit flipped.
    route = col("route")
    probes = queries.withColumns(
        {
            "home": route,
            "flips": compute_probe_radius(col("floor") / col("length") / index.radius),
        }
    )
    has_flips_left = bit_count(route.bitwiseXOR(col("home"))) < col("flips")
    for bit in range(n_bits):
        next_routes = when(
            has_flips_left, array(route, route.bitwiseXOR(1 << bit))
        ).otherwise(array(route))
        probes = probes.withColumn("route", explode(next_routes))
    return probes


def search_index(
    index: ForestIndex,
    queries: DataFrame,
    k: int = 20,
    miss_rate: float = 0.05,
    tally: Accumulator | None = None,
) -> DataFrame:
    """Search a prebuilt index, with the same output as ``search_forest``. ``tally`` counts scored candidates."""
    if not 1 <= k <= index.max_k:
        raise ValueError(f"This index serves from 1 to {index.max_k} neighbors.")
    tally = tally or queries.sparkSession.sparkContext.accumulator(0)
    routed = _assign_routes(queries, index.route_bits, index.seed)

    # Split the miss rate budget evenly between route selection and tree search.
    initial_probes = routed.join(index.routes, ROUTE_KEYS).withColumns(
        {"part": _shard_part_column(), "floor": lit(-math.inf)}
    )
    neighbors = _search_shards(index, initial_probes, k, miss_rate / 2, tally)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    hamming_distance = bit_count(col("route").bitwiseXOR(col("home")))

    # Probe the closest routes first, since the k-th score they raise prunes most of the others.
    probe_radii = [flips for flips in (1, 2) if 2 * flips < index.route_bits]
    for prev_flips, flips in pairwise([-1, *probe_radii, index.route_bits]):
        neighbors = materialize(
            neighbors.withColumn("rank", rank).where(col("rank") <= k)
        )
        min_scores = (
            neighbors.where(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        with_min_scores = routed.join(
            min_scores.hint("merge"), "vec_id", "left"
        ).fillna(-math.inf, ["floor"])
        probes = (
            _select_probe_routes(with_min_scores, index, flips, miss_rate / 2)
            .where(hamming_distance > prev_flips)
            .join(index.routes, ROUTE_KEYS)
            .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
            .where((hamming_distance > 0) | (col("part") != _shard_part_column()))
        )
        neighbors = _search_shards(index, probes, k, miss_rate / 2, tally).union(
            neighbors.drop("rank")
        )
    return neighbors.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def search_forest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    trees: int = 64,
    miss_rate: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``k`` of ``vectors`` by inner product for each of ``queries``.

    Both inputs have ``vec_id`` and ``embedding``. The probability of missing a true neighbor is at most about
    ``miss_rate``; more trees achieve it with fewer candidates. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the exact inner product in double precision. Ties are broken by the smaller id.

    A query never matches its own id, and returns all candidates if there are fewer than ``k``. Rows with a null id
    are dropped, as are vectors that are null, empty or zero or contain a null or non-finite value. Only vectors of
    the same dimensionality are compared. Duplicate ids are reduced to their greatest vector. Other columns are
    ignored, and an empty input returns no rows.
    """
    if min(k, trees) < 1:
        raise ValueError("k and trees must be positive.")
    return search_index(build_index(vectors, k, trees, seed), queries, k, miss_rate)


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_forest(embeddings, embeddings.where(col("vec_id") % 20 == 0))
