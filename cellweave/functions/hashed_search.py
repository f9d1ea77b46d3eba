"""Approximate nearest neighbor search that scales linearly with the number of cells.

Random-hyperplane locality-sensitive hashing (LSH) gives each cell a code of sign bits, and cells that are close in
code order are compared. This finds some true neighbors and many near misses. NN-descent (Dong, Charikar and Li, 2011)
then compares the cells within each neighborhood until the neighbor lists converge, since a neighbor's neighbor is
likely a neighbor too. Unlike region-based pruning, neither step needs low dimensionality, so both work in gene space.

External queries, such as new cells to be labelled, enter the neighbor graph at their own position in code order.
They greedily follow its edges toward closer cells, using the same refinement loop and convergence criterion.
"""

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_union,
    arrow_udf,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    rint,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cellweave.functions.counts import NUM_SALTS, broadcast_if_small
from cellweave.functions.ranks import with_running_total
from cellweave.functions.search import (
    EUCLIDEAN,
    NEIGHBOR_SCHEMA,
    TIE_MARGIN,
    Metric,
    select_top_k,
    assign_locality_blocks,
    find_nearest_cells,
    find_nearest_in_regions,
    find_nearest_rows,
    with_pair_distances,
)
from cellweave.functions.storage import ensure_checkpoint_dir, materialize

log = logging.getLogger(__name__)

N_TABLES = 4
HASH_BITS = 62
SORTED_PREFIX_BITS = 24
BUCKET_CELLS = 512
# Hyperplane normals are drawn from the top principal axes of a sample of cells; other directions are noise.
PLANE_AXES = 32
PLANE_SAMPLE_CELLS = 1024

# Maximum number of vector values (256 MB) that a block fetches for the neighborhoods of its cells.
BLOCK_VALUES = 2**25
CHUNK_VALUES = 2**20
# Candidate lists are longer than k by this factor, since near misses lead to true neighbors obscured by noise.
CANDIDATE_LIST_FACTOR = 1.8
# The lists have converged when an iteration updates less than this fraction of their entries.
SETTLED_SHARE = 0.01

# Each cell in the index graph links to this many neighbors, and up to as many reverse neighbors.
GRAPH_NEIGHBORS = 16
# Number of nearby queries that traverse the graph as one block; each is compared with all of the block's candidates.
WALKING_CELLS = 256


class HashedNeighbors(NamedTuple):
    """Approximate neighbors in the ``find_nearest_cells`` schema, and the number of distances computed."""

    neighbors: DataFrame
    n_compared: int


def _pad_vectors(points: DataFrame) -> DataFrame:
    """Zero-pad vectors to the same length, so that one set of hyperplanes works for every scope."""
    if dict(points.dtypes)["vector"] == "binary":
        return points
    max_length = points.agg(F.max(F.size("vector"))).first()[0]
    padding = array_repeat(lit(0.0), max_length - F.size("vector"))
    return points.withColumn(
        "vector", concat(col("vector").cast("array<double>"), padding)
    )


def _compute_bucket_positions(
    points: DataFrame, metric: Metric, seed: int
) -> DataFrame:
    """Compute each cell's ``position`` in code order among the ``n_cells`` of its scope, per hash ``table``.

    Only cells with ``is_target`` are counted. Any other cell shares the position of an adjacent target.
    """
    sampled_points = (
        points.orderBy(xxhash64(lit(seed), "cell_id"), "scope")
        .limit(PLANE_SAMPLE_CELLS)
        .toArrow()
    )
    sample = metric.coordinates(sampled_points["vector"].combine_chunks())
    centered = sample - sample.mean(axis=0)
    axes = np.linalg.eigh(centered @ centered.T)[1][:, -PLANE_AXES:].T @ centered
    rng = np.random.default_rng(seed)
    normals = rng.standard_normal((N_TABLES * HASH_BITS, len(axes))) @ axes
    # Each hyperplane passes through a sampled cell, so that dense clusters far from the center are also split.
    offsets = (normals * rng.choice(sample, len(normals))).sum(axis=1)

    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        chunks = [
            vectors[start : start + BUCKET_CELLS]
            for start in range(0, len(vectors), BUCKET_CELLS)
        ]
        sign_bits = np.vstack(
            [metric.coordinates(chunk) @ normals.T > offsets for chunk in chunks]
        )
        codes = sign_bits.reshape(-1, HASH_BITS) @ (1 << np.arange(HASH_BITS))
        return pa.ListArray.from_arrays(
            np.arange(0, len(codes) + 1, N_TABLES, dtype=np.int32), codes
        )

    # Identical cells share a code. Salt it to avoid skew, and spread the cells over their range of positions.
    salt = pmod(xxhash64("cell_id", "table"), lit(NUM_SALTS))
    hash_codes = points.select(
        "scope",
        "cell_id",
        "is_target",
        posexplode(hash_vectors("vector")).alias("table", "code"),
    )
    hash_codes = hash_codes.withColumn("salt", salt).checkpoint()
    keys = ["scope", "table", "code", "salt"]
    prefix = shiftright("code", HASH_BITS - SORTED_PREFIX_BITS)
    counts = hash_codes.groupBy(*keys).agg(count_if("is_target").alias("count"))
    running_totals = with_running_total(counts, keys[:2], prefix, keys[2:], "count")
    scope_sizes = broadcast_if_small(
        points.filter(col("is_target"))
        .groupBy("scope")
        .agg(count("*").alias("n_cells"))
    )
    position = col("before") + pmod(F.hash("cell_id"), greatest("count", lit(1)))
    positions = (
        hash_codes.join(running_totals, keys)
        .join(scope_sizes, "scope")
        .withColumn("position", least(position, col("n_cells") - 1))
    )
    return positions.select(
        "scope", "table", "cell_id", "is_target", "position", "n_cells"
    ).checkpoint()


def _split_into_blocks(positions: DataFrame, size: int) -> DataFrame:
    """Split each hash table's positions into equal ranges of at least ``size`` cells, numbered as ``block``."""
    n_blocks = greatest(floor(col("n_cells") / size), lit(1))
    block = floor(col("position") / col("n_cells") * n_blocks)
    return positions.select("scope", "table", "cell_id", block.alias("block"))


def _search_buckets(
    points: DataFrame, buckets: DataFrame, k: int, metric: Metric, tally: Accumulator
) -> DataFrame:
    """Find each cell's ``k`` nearest neighbors within every bucket that contains it."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("cell_id")
        ids = bucket["cell_id"].to_numpy()
        coords = metric.coordinates(bucket["vector"].combine_chunks())
        row, column, distance = find_nearest_rows(coords, coords, ids, ids, k, metric)
        tally.add(len(ids) * (len(ids) - 1) // 2)
        columns = {
            "cell_id": ids[row],
            "neighbor_id": ids[column],
            "distance": distance,
        }
        return pa.table({"scope": bucket["scope"].take(row), **columns})

    bucketed_points = buckets.join(points.hint("merge"), ["scope", "cell_id"])
    return bucketed_points.groupBy("scope", "table", "block").applyInArrow(
        search_bucket, NEIGHBOR_SCHEMA
    )


def _build_neighborhoods(neighbors: DataFrame, k: int) -> DataFrame:
    """Collect each cell's neighbors and ``k`` closest reverse neighbors, keeping cells where any edge ``is_new``."""
    forward = neighbors.select("scope", "cell_id", "neighbor_id", "distance", "is_new")
    reverse = select_top_k(
        forward.toDF("scope", "neighbor_id", "cell_id", "distance", "is_new"), k
    ).drop("neighbor_rank")
    return (
        forward.unionByName(reverse)
        .groupBy("scope", "cell_id")
        .agg(
            collect_set(when(col("is_new"), col("neighbor_id"))).alias("new"),
            collect_set("neighbor_id").alias("all"),
        )
        .filter(F.size("new") > 0)
        .select(
            "scope",
            "cell_id",
            F.size("new").alias("n_new"),
            array_union(sort_array("new"), sort_array("all")).alias("members"),
        )
    )


def _compare_within_neighborhoods(
    neighborhoods: pa.Table,
    members: pa.Table,
    k: int,
    metric: Metric,
    tally: Accumulator,
) -> pa.Table:
    """Compare each neighborhood's new members, which are listed first, with all of its members.

    ``members`` has one row per member, with its ``known`` neighbors and its ``bound``, the distance to the farthest
    of them. Returns each member's ``k`` closest candidates that are not yet known and are closer than its bound.
    """
    members = members.sort_by("member")
    ids = members["member"].to_numpy()
    bounds = members["bound"].to_numpy() - TIE_MARGIN
    coords = metric.coordinates(members["vector"].combine_chunks())
    sizes = pc.list_value_length(neighborhoods["members"]).to_numpy()
    n_new = neighborhoods["n_new"].to_numpy()
    slot = np.arange(sizes.max())
    is_valid = slot < sizes[:, None]
    is_new = slot < n_new[:, None]
    member_index = np.zeros(is_valid.shape, dtype=np.int64)
    member_index[is_valid] = np.searchsorted(
        ids, pc.list_flatten(neighborhoods["members"]).to_numpy()
    )
    tally.add(int((n_new * (2 * sizes - n_new - 1) // 2).sum()))

    # Batch neighborhoods with similar numbers of new members to minimize padding in the matrix products.
    pairs, distances = [], []
    n_chunks = min(
        len(member_index), member_index.size * coords.shape[1] // CHUNK_VALUES + 1
    )
    for chunk in np.array_split(
        np.lexsort((neighborhoods["cell_id"].to_numpy(), n_new)), n_chunks
    ):
        chunk_coords = coords[member_index[chunk]]
        new_slots = slice(n_new[chunk[-1]])
        chunk_distances = metric.distances(chunk_coords[:, new_slots], chunk_coords)
        pair_mask = (
            is_new[chunk, new_slots, None]
            & is_valid[chunk, None]
            & (slot[new_slots, None] < slot)
        )
        left, right = np.broadcast_arrays(
            member_index[chunk, new_slots, None], member_index[chunk, None]
        )
        for cell, candidate in ((left, right), (right, left)):
            is_closer = pair_mask & (chunk_distances < bounds[cell])
            pairs.append(cell[is_closer] * len(ids) + candidate[is_closer])
            distances.append(chunk_distances[is_closer])
    pairs, first_index = np.unique(np.concatenate(pairs), return_index=True)
    distance = np.concatenate(distances)[first_index]

    known = members["known"].combine_chunks()
    known_index = pc.index_in(known.flatten(), members["member"].combine_chunks())
    known_pairs = (
        pc.add(pc.multiply(pc.list_parent_indices(known), len(ids)), known_index)
        .drop_null()
        .to_numpy()
    )
    row, column = np.divmod(pairs, len(ids))
    order = np.flatnonzero(~np.isin(pairs, known_pairs, assume_unique=True))
    order = order[np.lexsort((distance[order].round(9), row[order]))]
    top_k = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
    row, column = row[top_k], column[top_k]
    columns = {
        "cell_id": ids[row],
        "neighbor_id": ids[column],
        "distance": metric.paired(coords, coords, row, column),
    }
    return pa.table(
        {"scope": pa.repeat(neighborhoods["scope"][0], len(row)), **columns}
    )


def _search_neighbors_of_neighbors(
    points: DataFrame,
    neighbors: DataFrame,
    blocks: DataFrame,
    k: int,
    metric: Metric,
    tally: Accumulator,
) -> DataFrame:
    """Find candidates closer than ``neighbors``. Nearby neighborhoods overlap, so a block fetches each vector once."""
    neighborhoods = (
        _build_neighborhoods(neighbors, k)
        .join(blocks.hint("merge"), ["scope", "cell_id"])
        .checkpoint()
    )
    kth_distance = when(count("*") == k, F.max("distance")).otherwise(float("inf"))
    known_neighbors = neighbors.groupBy("scope", "cell_id").agg(
        collect_list("neighbor_id"), kth_distance
    )
    members = points.join(known_neighbors.hint("merge"), ["scope", "cell_id"])
    block_members = (
        neighborhoods.select("scope", "block", explode("members"))
        .toDF("of_scope", "of_block", "member")
        .distinct()
        .join(
            members.toDF("of_scope", "member", "vector", "known", "bound").hint(
                "merge"
            ),
            ["of_scope", "member"],
        )
    )
    return (
        neighborhoods.groupBy("scope", "block")
        .cogroup(block_members.groupBy("of_scope", "of_block"))
        .applyInArrow(
            lambda left, right: _compare_within_neighborhoods(
                left, right, k, metric, tally
            ),
            NEIGHBOR_SCHEMA,
        )
    )


def _refine_neighbor_lists(
    initial: DataFrame, k: int, find_candidates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Refine the ``initial`` neighbors with ``find_candidates`` until convergence, keeping ``k`` per cell."""

    def merge_candidates(candidates: DataFrame) -> DataFrame:
        by_pair = candidates.repartition("scope", "cell_id").groupBy(
            "scope", "cell_id", "neighbor_id"
        )
        return materialize(
            select_top_k(
                by_pair.agg(
                    *(F.min(name).alias(name) for name in ("distance", "is_new"))
                ),
                k,
            )
        )

    neighbors = merge_candidates(initial.withColumn("is_new", lit(True)))
    while (
        update_rate := neighbors.agg(avg(col("is_new").cast("int"))).first()[0] or 0
    ) > SETTLED_SHARE:
        log.info("%.1f%% of the neighbors are new.", 100 * update_rate)
        previous = neighbors.drop("neighbor_rank").withColumn("is_new", lit(False))
        neighbors = merge_candidates(
            previous.unionByName(
                find_candidates(neighbors).withColumn("is_new", lit(True))
            )
        )
    return neighbors.drop("is_new")


def find_hashed_neighbors(
    points: DataFrame, k: int, metric: Metric = EUCLIDEAN, seed: int = 0
) -> HashedNeighbors:
    """Find the approximate ``k`` nearest neighbors of every point within its scope, with exact distances.

    Vectors in a scope must have the same length. Every cell gets ``k`` neighbors, or all other cells if there are
    fewer. Bucket and neighborhood sizes are bounded for any input, even around a hub that most cells link to.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    points = points.select("scope", "cell_id", "vector").checkpoint()
    if points.isEmpty():
        return HashedNeighbors(
            select_top_k(spark.createDataFrame([], NEIGHBOR_SCHEMA), k), 0
        )

    n_candidates = math.ceil(CANDIDATE_LIST_FACTOR * k)
    comparison_counter = spark.sparkContext.accumulator(0)
    padded = _pad_vectors(points)
    positions = _compute_bucket_positions(
        padded.withColumn("is_target", lit(True)), metric, seed
    )
    buckets = _split_into_blocks(positions, max(BUCKET_CELLS, 2 * (n_candidates + 1)))

    n_dims = metric.coordinates(
        padded.limit(1).toArrow()["vector"].combine_chunks()
    ).shape[1]
    block_size = min(BLOCK_VALUES // (2 * n_candidates * n_dims) + 1, BUCKET_CELLS)
    blocks = _split_into_blocks(positions.filter(col("table") == 0), block_size).drop(
        "table"
    )
    neighbors = _refine_neighbor_lists(
        _search_buckets(points, buckets, n_candidates, metric, comparison_counter),
        n_candidates,
        lambda current: _search_neighbors_of_neighbors(
            points, current, blocks, n_candidates, metric, comparison_counter
        ),
    )
    return HashedNeighbors(
        neighbors.filter(col("neighbor_rank") <= k), comparison_counter.value
    )


def build_neighbor_index(targets: DataFrame, metric: Metric = EUCLIDEAN) -> DataFrame:
    """Build the graph for ``search_neighbor_index``: each target with its ``vector`` and neighborhood ``members``."""
    targets = targets.select("scope", "cell_id", "vector")
    neighbors = find_hashed_neighbors(
        targets, GRAPH_NEIGHBORS, metric
    ).neighbors.withColumn("is_new", lit(True))
    neighborhoods = _build_neighborhoods(neighbors, GRAPH_NEIGHBORS).drop("n_new")
    return materialize(
        targets.join(neighborhoods.hint("merge"), ["scope", "cell_id"], "left")
    )


def search_neighbor_index(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    metric: Metric = EUCLIDEAN,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``find_nearest_cells`` for ``queries`` using an index from ``build_neighbor_index``.

    Distances are exact, and every query gets ``k`` neighbors, or all other targets in its scope if there are fewer.
    The work per query and iteration is bounded regardless of the number of targets. Queries far from all targets may
    be skewed into one bucket, which is then searched in tiles.
    """
    cell_key = ["scope", "cell_id"]
    queries = queries.select(*cell_key, "vector").checkpoint()
    targets = index.drop("members").hint("merge")
    if queries.isEmpty() or index.isEmpty():
        return select_top_k(index.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA), k)

    n_candidates = max(math.ceil(CANDIDATE_LIST_FACTOR * k), 2 * GRAPH_NEIGHBORS)
    all_points = targets.withColumn("is_target", lit(True)).unionByName(
        queries.withColumn("is_target", lit(False))
    )
    positions = _compute_bucket_positions(_pad_vectors(all_points), metric, seed)

    def assign_buckets(points: DataFrame, is_target: bool) -> DataFrame:
        buckets = _split_into_blocks(
            positions.filter(col("is_target") == is_target),
            max(BUCKET_CELLS, 2 * (n_candidates + 1)),
        )
        return (
            buckets.select(*cell_key, xxhash64("table", "block").alias("region"))
            .join(points, cell_key)
            .checkpoint()
        )

    blocks = (
        assign_locality_blocks(queries, WALKING_CELLS, metric)
        .withColumnRenamed("block", "region")
        .hint("merge")
    )
    assigned_queries = queries.join(blocks, cell_key).checkpoint()

    def expand_frontier(neighbors: DataFrame) -> DataFrame:
        """Compare each block of queries with the neighborhoods of its newly found neighbors."""
        candidates = (
            neighbors.filter(col("is_new"))
            .join(blocks, cell_key)
            .select("scope", "region", col("neighbor_id").alias("cell_id"))
            .distinct()
            .join(index.drop("vector").hint("merge"), cell_key)
            .select("scope", "region", explode("members").alias("cell_id"))
            .distinct()
            .join(targets, cell_key)
        )
        bound = when(count("*") == n_candidates, F.max("distance")).otherwise(
            float("inf")
        )
        query_state = neighbors.groupBy(*cell_key).agg(
            bound.alias("bound"), bool_or("is_new").alias("is_moving")
        )
        active_queries = assigned_queries.join(
            query_state.filter(col("is_moving")).drop("is_moving").hint("merge"),
            cell_key,
        )
        return find_nearest_in_regions(
            active_queries.checkpoint(), candidates.checkpoint(), n_candidates, metric
        )

    bucketed_queries = assign_buckets(queries, False).withColumn(
        "bound", lit(float("inf"))
    )
    neighbors = _refine_neighbor_lists(
        find_nearest_in_regions(
            bucketed_queries, assign_buckets(targets, True), n_candidates, metric
        ),
        n_candidates,
        expand_frontier,
    )
    return neighbors.filter(col("neighbor_rank") <= k)


def make_neighbor_search(
    targets: DataFrame, k: int, metric: Metric = EUCLIDEAN, reach: float = 1.0
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that finds the nearest ``targets`` for queries. With ``reach`` 0, all calls share one index."""
    if reach == 0:
        index = build_neighbor_index(targets, metric)
        return lambda queries: search_neighbor_index(queries, index, k, metric)
    return lambda queries: find_nearest_cells(queries, targets, k, metric, reach)


def approximate_neighbor_ranks(
    pairs: DataFrame, vectors: DataFrame, targets: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Approximate ``with_neighbor_ranks`` using only the ``k`` nearest targets an index search finds for each cell.

    Ranks therefore never exceed the true rank, and are capped at ``k`` + 1.
    """
    cell_key = ["scope", "cell_id"]
    vectors = vectors.select("cell_id", "vector").hint("merge")
    index = build_neighbor_index(targets.join(vectors, "cell_id"), metric)
    neighbors = search_neighbor_index(
        pairs.select(*cell_key).distinct().join(vectors, "cell_id"), index, k, metric
    )
    sort_key = struct(rint(col("distance") * 1e9).alias("distance"), "neighbor_id")
    neighbor_keys = neighbors.groupBy(*cell_key).agg(
        collect_list(sort_key).alias("rivals")
    )
    rank = F.size(F.filter("rivals", lambda neighbor_key: neighbor_key < sort_key)) + 1
    joined = with_pair_distances(pairs, vectors, metric).join(
        neighbor_keys.hint("merge"), cell_key
    )
    return joined.withColumn("neighbor_rank", rank.cast("long")).drop("rivals")


def build_knn_graph(
    points: DataFrame,
    k: int,
    metric: Metric = EUCLIDEAN,
    reach: float = 1.0,
    hashed: bool = False,
) -> DataFrame:
    """Build the k-nearest-neighbor graph of ``points``, in the ``find_nearest_cells`` schema.

    With ``hashed``, approximate neighbors bound each cell's search radius, and the result is still exact at a
    ``reach`` of 1. A ``reach`` of 0 skips the region search and returns the approximate neighbors directly.
    """
    approx_neighbors = (
        find_hashed_neighbors(points, k, metric).neighbors
        if hashed or reach == 0
        else None
    )
    return (
        approx_neighbors
        if reach == 0
        else find_nearest_cells(points, points, k, metric, reach, approx_neighbors)
    )
