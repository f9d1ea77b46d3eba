"""Nearest-neighbor search among cells, and compact blocks of nearby cells.

Points are rows of ``scope``, ``cell_id`` and ``vector``; cells only meet cells of the same scope. A
vector is an array of numbers or, in gene space, its non-zero entries packed as bytes.

A large scope is divided into regions by a tree of k-means centers, which is itself a table. A cell first
searches its own region, which bounds how far its neighbors can be, and then only the regions whose cells can
lie within that bound. Regions are cut into tiles of bounded size, so a crowded one spreads over many tasks.

In many dimensions a fixed share of all regions is in a cell's reach, so cells do not travel to them. A large group of
nearby cells stays in one task with its best neighbors so far, and a shard of tiles passes by. Groups and shards are
each stored once and read in place, so nothing is copied or shuffled for their meetings.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    forall,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cellweave.functions.blocks import WHOLE_ATLAS, as_matrix, each_row, sorted_runs
from cellweave.functions.counts import broadcast_if_small
from cellweave.functions.storage import ensure_checkpoint_dir, stored

EMBEDDING_SIZE = 30
CORRECTED_REDUCTION = "corrected_embedding"
DEFAULT_REDUCTIONS = ("embedding", CORRECTED_REDUCTION, "components")
MAP_COLUMNS = ("map_x", "map_y")
SPARSE_ENTRY = np.dtype([("gene_no", "<i4"), ("value", "<f8")])
NEIGHBOR_SCHEMA = "scope string, cell_id long, neighbor_id long, distance double"

REGION = ["scope", "region"]
REGION_CELLS = 2048
TILE_QUERIES = 2048
TILE_TARGETS = 12288
# With fewer regions than this, a second pass costs more than the comparisons that it saves.
MIN_SEARCH_REGIONS = 8
APPROXIMATE_REACH = 0.35
# A region is ruled out by its borders with so many of the centers nearest to the searching cell.
BOUNDING_CENTERS = 8
# Every group of searching cells reads all shards of tiles and answers once for each, so both are few and large.
GROUPS_PER_CORE = 2
GROUP_BYTES = 128 * 2**20
SHARD_BYTES = 512 * 2**20

MAX_CHILDREN = 256
SAMPLE_PER_CENTER = 32
MIN_SAMPLE_PER_CENTER = 4
KMEANS_STEPS = 8

CHUNK_DISTANCES = 2**19
# Distances tie at 9 decimals, so every bound leaves a little more room than that.
TIE_MARGIN = 2e-9


@dataclass(frozen=True)
class Metric:
    """How vectors are compared: 'euclidean', or 1 minus their 'cosine' or their 'correlation'.

    ``width`` is the number of genes when vectors are sparse.
    """

    kind: str = "euclidean"
    width: int | None = None

    def coordinates(self, vectors: pa.Array) -> np.ndarray:
        """Vectors of one scope as a matrix whose Euclidean distances order pairs as the metric does."""
        if self.width is None:
            matrix = as_matrix(vectors)
        else:
            matrix = np.zeros((len(vectors), max(self.width, 1)))
            entries = np.frombuffer(b"".join(vectors.to_pylist()), SPARSE_ENTRY)
            row_no = np.repeat(
                np.arange(len(vectors)),
                pc.binary_length(vectors).to_numpy() // SPARSE_ENTRY.itemsize,
            )
            matrix[row_no, entries["gene_no"]] = entries["value"]
        if self.kind == "correlation":
            varies = np.ptp(matrix, axis=1, keepdims=True) > 0
            matrix = (matrix - matrix.mean(axis=1, keepdims=True)) * varies
        if self.kind != "euclidean":
            lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
            matrix /= np.where(lengths > 0, lengths, 1.0)
        return matrix

    def radius(self, distances: np.ndarray) -> np.ndarray:
        """The Euclidean radius around such coordinates that holds everything up to, or tied with, a distance."""
        distances = distances + TIE_MARGIN
        return distances if self.kind == "euclidean" else np.sqrt(2 * distances)

    def distances(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """All distances between the rows of two such matrices, or of two stacks of them, by matrix products."""
        return (
            np.sqrt(_squared_distances(points, others))
            if self.kind == "euclidean"
            else 1 - points @ others.mT
        )

    def paired(
        self,
        points: np.ndarray,
        others: np.ndarray,
        row: np.ndarray,
        column: np.ndarray,
    ) -> np.ndarray:
        """The distance from each ``points[row]`` to its ``others[column]``, in full precision even if it is tiny."""
        distance = np.empty(len(row))
        step = CHUNK_DISTANCES // 8 // points.shape[1] + 1
        for start in range(0, len(row), step):
            at = slice(start, start + step)
            if self.kind == "euclidean":
                distance[at] = np.linalg.norm(
                    points[row[at]] - others[column[at]], axis=1
                )
            else:
                distance[at] = np.maximum(
                    1 - np.einsum("ij,ij->i", points[row[at]], others[column[at]]), 0
                )
        return distance


EUCLIDEAN = Metric()
COSINE = Metric("cosine")


def embedded_cells(
    cells: DataFrame, reduction: str | None = None, dimensions: int = 0
) -> DataFrame:
    """The cells with complete, finite coordinates in the array column ``reduction``, as points.

    By default that is ``embedding``, which must have 30 values, or else what batch correction or clustering stored.
    A point has the first ``dimensions`` of those values, or all of them if that is 0.
    An atlas keeps its own map; in one without, the first two coordinates stand in for it.
    """
    reduction = reduction or next(
        (name for name in DEFAULT_REDUCTIONS if name in cells.columns), "embedding"
    )
    is_complete = (
        F.size(reduction) == EMBEDDING_SIZE
        if reduction == "embedding"
        else F.size(reduction) > 0
    )
    is_finite = forall(reduction, lambda value: F.abs(value) < float("inf"))
    stand_ins = {
        name: coalesce(get(reduction, axis).cast("double"), lit(0.0))
        for axis, name in enumerate(MAP_COLUMNS)
        if name not in cells.columns
    }
    points = {
        "scope": lit(WHOLE_ATLAS),
        "vector": F.slice(reduction, 1, dimensions or F.size(reduction)),
    }
    return cells.filter(is_complete & is_finite).withColumns(points | stand_ins)


def mapped_cells(
    cells: DataFrame, map_columns: Sequence[str] = MAP_COLUMNS
) -> DataFrame:
    """The cells with a finite position in the two ``map_columns``, as ``map_x`` and ``map_y``.

    An atlas that has no map of its own is placed as in ``embedded_cells``.
    """
    if tuple(map_columns) == MAP_COLUMNS and not set(MAP_COLUMNS) <= set(cells.columns):
        return embedded_cells(cells)
    x, y = (col(name).cast("double") for name in map_columns)
    return cells.filter(F.abs(x) + F.abs(y) < float("inf")).withColumns(
        {"map_x": x, "map_y": y}
    )


def sparse_vectors(
    offsets: np.ndarray, gene_no: np.ndarray, value: np.ndarray
) -> pa.Array:
    """Vectors in gene space, each from the entries between two ``offsets``. As bytes they are cheap to shuffle."""
    entries = np.empty(len(value), SPARSE_ENTRY)
    entries["gene_no"], entries["value"] = gene_no, value
    buffers = [
        pa.py_buffer((offsets * SPARSE_ENTRY.itemsize).astype(np.int32)),
        pa.py_buffer(entries.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def gene_vectors(blocks: DataFrame) -> DataFrame:
    """The cells of ``matrix_blocks`` as stored points in gene space."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in each_row(batches):
            offsets = np.searchsorted(block.row_no, np.arange(len(block.cell_id) + 1))
            scopes = pa.repeat(block.scope, len(block.cell_id))
            vectors = sparse_vectors(offsets, block.gene_no, block.value)
            yield pa.record_batch(
                {"scope": scopes, "cell_id": block.cell_id, "vector": vectors}
            )

    return blocks.mapInArrow(
        unpack, "scope string, cell_id long, vector binary"
    ).checkpoint()


def unit_vectors(points: DataFrame) -> DataFrame:
    """Scale each dense ``vector`` to length 1. One that is zero, up to rounding, stays zero."""

    @arrow_udf("array<double>")
    def to_unit_length(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy()
        sizes = vectors.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        lengths = np.sqrt(np.bincount(owner, values**2))
        offsets = np.concatenate([[0], sizes.cumsum()]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, values / np.where(lengths > 1e-12, lengths, np.inf)[owner]
        )

    return points.withColumn("vector", to_unit_length("vector"))


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """All squared distances by one matrix product, taken around a center so that close points stay distinct."""
    points, centers = points - centers[..., :1, :], centers - centers[..., :1, :]
    norms = [(side**2).sum(axis=-1, keepdims=True) for side in (points, centers)]
    return np.maximum(norms[0] - 2 * points @ centers.mT + norms[1].mT, 0)


def _fit_centers(
    points: DataFrame, metric: Metric, region_cells: int, seed: int
) -> DataFrame:
    """For each region that is too large, the k-means ``centers`` of its children, fitted on a bounded sample.

    The centers only decide where work is done. Every cell is assigned to one of them afterwards.
    """

    def k_means(sample: pa.Table) -> pa.Table:
        drawn = metric.coordinates(sample.sort_by("draw")["vector"].combine_chunks())
        centers = drawn[: sample["n_children"][0].as_py()]
        for _ in range(KMEANS_STEPS):
            nearest = _squared_distances(drawn, centers).argmin(axis=1)
            # A nearly empty region would give its cells no bound, and they would have to search everywhere.
            members = np.bincount(nearest)
            kept = np.flatnonzero(members >= min(MIN_SAMPLE_PER_CENTER, members.max()))
            centers = np.array(
                [drawn[nearest == center].mean(axis=0) for center in kept]
            )
        return (
            sample.select(REGION)
            .slice(0, 1)
            .append_column("centers", [[centers.ravel()]])
        )

    n_children = least(F.round(col("count") / region_cells), lit(MAX_CHILDREN)).cast(
        "int"
    )
    crowded = (
        points.groupBy(*REGION)
        .count()
        .withColumn("n_children", n_children)
        .filter(col("n_children") > 1)
    )
    return (
        points.join(broadcast_if_small(crowded.checkpoint()), REGION)
        .withColumn(
            "draw", pmod(xxhash64("cell_id", "region", lit(seed)), lit(2**53)) / 2**53
        )
        .filter(col("draw") * col("count") < col("n_children") * SAMPLE_PER_CENTER)
        .groupBy(*REGION)
        .applyInArrow(k_means, "scope string, region long, centers array<double>")
        .checkpoint()
    )


def _children_in_reach(
    squared: np.ndarray,
    children: np.ndarray,
    clearances: pa.StructArray,
    radii: np.ndarray,
    reach: float,
) -> np.ndarray:
    """Whether each point has to visit each child, given its ``squared`` distances to the children's centers.

    A child's cells all lie beyond the plane halfway between its center and any other, and by their clearance
    further still. Differences of squared distances are ``2 * span`` times such distances from the plane.
    """
    spans = np.sqrt(_squared_distances(children, children)) + 1e-100
    child, other, measured = (field.to_numpy() for field in clearances.flatten())
    clearance = np.full_like(spans, np.inf)
    clearance[other, child] = measured

    visits = np.ones(squared.shape, dtype=bool)
    for rank, center in enumerate(
        squared.argsort(axis=1, kind="stable")[:, :BOUNDING_CENTERS].T
    ):
        lead = (
            squared
            - np.take_along_axis(squared, center[:, None], axis=1)
            - 1e-12 * squared.max()
        )
        allowed = 2 * spans[center] * radii[:, None]
        visits &= lead + clearance[center] <= allowed
        if rank == 0:
            visits &= lead <= reach * allowed
    return visits


def _descend(
    points: DataFrame, centers: DataFrame, metric: Metric, measure: bool = False
) -> DataFrame:
    """Move each point down to its region's nearest child.

    With ``measure``, one point of each child in every batch gets ``leads``: for each center, the least amount by
    which those points are nearer to their own, in squared distance.
    """

    def route(members: pa.Table, parent: pa.Table) -> pa.Table:
        child, leads = 0, [None] * len(members)
        if len(parent):
            positions = metric.coordinates(members["vector"].combine_chunks())
            children = (
                parent["centers"][0].values.to_numpy().reshape(-1, positions.shape[1])
            )
            squared = _squared_distances(positions, children)
            child = squared.argmin(axis=1)
            if measure:
                for own, first in zip(*np.unique(child, return_index=True)):
                    inside = squared[child == own]
                    leads[first] = (inside - inside[:, [own]]).min(
                        axis=0
                    ) - 1e-12 * inside.max()
        regions = pa.array(members["region"].to_numpy() * MAX_CHILDREN + child)
        routed = members.drop_columns(["part", "region"]).append_column(
            "region", regions
        )
        return (
            routed.append_column("leads", pa.array(leads, pa.list_(pa.float64())))
            if measure
            else routed
        )

    sizes = (
        points.groupBy(*REGION)
        .agg(ceil(F.count("*") / TILE_QUERIES).alias("n_parts"))
        .checkpoint()
    )
    parts = (
        points.join(broadcast_if_small(sizes), REGION)
        .withColumn("part", pmod(xxhash64("cell_id"), col("n_parts")))
        .drop("n_parts")
    )
    copies = (
        centers.join(sizes, REGION)
        .withColumn("of_part", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumnsRenamed({"scope": "of_scope", "region": "of_region"})
        .drop("n_parts")
    )
    carried = points.drop("region").schema.toNullable().toDDL()
    schema = f"{carried}, region long" + (", leads array<double>" if measure else "")
    paired = parts.groupBy(*REGION, "part").cogroup(
        copies.groupBy("of_scope", "of_region", "of_part")
    )
    return stored(paired.applyInArrow(route, schema))


def _divide(
    points: DataFrame,
    metric: Metric,
    region_cells: int,
    min_regions: int,
    seed: int = 0,
    measure: bool = True,
) -> tuple[DataFrame, list[DataFrame]]:
    """The points with their ``region``, and the centers of each level of the tree; small scopes need none.

    With ``measure``, centers come with ``clearances``: how far each child's cells stay behind each of its borders.
    """
    points = points.select(
        "scope", lit(0).cast("long").alias("region"), "cell_id", "vector"
    ).checkpoint()
    largest = points.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    levels = []
    while largest >= min_regions * region_cells * MAX_CHILDREN ** len(levels):
        centers = _fit_centers(points, metric, region_cells, seed)
        points = _descend(points, centers, metric, measure=measure)
        if measure:
            child = col("region") % MAX_CHILDREN
            clearances = (
                points.select(*REGION, posexplode("leads").alias("other", "lead"))
                .groupBy(*REGION, "other")
                .agg(F.min("lead").alias("lead"))
                .groupBy("scope", floor(col("region") / MAX_CHILDREN).alias("parent"))
                .agg(
                    collect_list(struct(child.alias("child"), "other", "lead")).alias(
                        "clearances"
                    )
                )
                .withColumnRenamed("parent", "region")
            )
            centers = centers.join(clearances, REGION).checkpoint()
            points = points.drop("leads")
        levels.append(centers)
    return points, levels


def nearby_blocks(
    points: DataFrame, block_cells: int, metric: Metric = EUCLIDEAN, seed: int = 0
) -> DataFrame:
    """Each cell's ``block``, a number shared by about ``block_cells`` nearby cells of its scope.

    Most edges of a neighbor graph stay inside such a block, so iterative graph algorithms can take
    many steps per shuffle. A region of more than twice that size is split by a hash of the cell id.
    """
    placed, levels = _divide(points, metric, block_cells, 2, seed, measure=False)
    if not levels:
        return placed.select("scope", "cell_id", col("region").alias("block"))
    sizes = placed.groupBy(*REGION).agg(
        ceil(F.count("*") / (2 * block_cells)).alias("n_parts")
    )
    block = xxhash64("region", pmod(xxhash64(lit(seed), "cell_id"), col("n_parts")))
    return (
        placed.join(sizes, REGION)
        .select("scope", "cell_id", block.alias("block"))
        .checkpoint()
    )


def _shortlist(
    points: np.ndarray, others: np.ndarray, k: int, radii: np.ndarray
) -> Iterator[tuple]:
    """Index pairs that surely include each point's ``k`` nearest ``others`` within its radius, ties and all.

    A single-precision matrix product does the screening, so every limit leaves room for its rounding error.
    """
    center = others.mean(axis=0)
    scale = max(
        np.abs(points - center).max(), np.abs(others - center).max(), TIE_MARGIN
    )
    points = (points - center) / scale
    others = (others - center) / scale
    norms = (points**2).sum(axis=1)
    left = np.column_stack([-2 * points, norms, np.ones(len(points))]).astype(
        np.float32
    )
    right = np.column_stack(
        [others, np.ones(len(others)), (others**2).sum(axis=1)]
    ).astype(np.float32)

    error = 1e-6 * np.sqrt(points.shape[1])
    last = min(k, len(others)) - 1
    step = max(points.shape[1] // 4, CHUNK_DISTANCES // len(others), 1)

    def within(squared: np.ndarray, radius: np.ndarray, norm: np.ndarray) -> np.ndarray:
        limit = (radius + TIE_MARGIN / scale) ** 2
        limit += error * (norm + limit) + 1e-30
        return squared <= limit[:, None].astype(np.float32)

    for start in range(0, len(points), step):
        rows = slice(start, start + step)
        # No two scaled points lie further apart than the diagonal of their cube.
        squared, radius = left[rows] @ right.T, np.minimum(
            radii[rows] / scale, 2 * np.sqrt(points.shape[1])
        )
        is_near = within(squared, radius, norms[rows])
        # Selecting the k-th costs more than the product, and is of no use where the radii leave fewer than that.
        if np.count_nonzero(is_near) > k * len(squared):
            kth = np.sqrt(np.maximum(np.partition(squared, last, axis=1)[:, last], 0))
            is_near = within(squared, np.minimum(kth, radius), norms[rows])
        row, column = np.divmod(np.flatnonzero(is_near), len(others))
        yield row + start, column


def nearest_rows(
    points: np.ndarray,
    others: np.ndarray,
    point_ids: np.ndarray,
    other_ids: np.ndarray,
    k: int,
    metric: Metric,
    bounds: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's ``k`` nearest ``others`` but itself, within its bound: rows, columns and distances, in order.

    ``others`` must be sorted by id.
    """
    radii = metric.radius(np.full(len(points), np.inf) if bounds is None else bounds)
    # One more than k is screened, since a cell may meet itself.
    if metric.kind == "euclidean":
        shortlists = _shortlist(points, others, k + 1, radii)
    else:
        # A zero vector gets an axis of its own, at a right angle to all others, so it just takes the smallest ids.
        is_zero = ~points.any(axis=1)
        asking = np.column_stack([points, is_zero, np.zeros(len(points))])
        offered = np.column_stack([others, np.zeros(len(others)), ~others.any(axis=1)])
        smallest_ids = np.nonzero(np.outer(is_zero, np.ones(min(k + 1, len(others)))))
        shortlists = chain(
            [smallest_ids],
            _shortlist(asking, offered, k + 1, np.where(is_zero, 0, radii)),
        )

    found = []
    for row, column in shortlists:
        distance = metric.paired(points, others, row, column)
        order = np.lexsort((column, distance.round(9), row))
        order = order[point_ids[row[order]] != other_ids[column[order]]]
        kept = order[
            np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k
        ]
        found.append((row[kept], column[kept], distance[kept]))
    return tuple(np.concatenate(part) for part in zip(*found))


def count_nearer_rows(
    points: np.ndarray,
    others: np.ndarray,
    other_ids: np.ndarray,
    row: np.ndarray,
    limits: np.ndarray,
    limit_ids: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    """For each ``points[row]``, how many ``others`` come before the cell ``limit_ids`` at the distance ``limits``."""
    counts = np.zeros(len(row), dtype=np.int64)
    limits = limits.round(9)
    by_row = np.argsort(row, kind="stable")
    step = max(CHUNK_DISTANCES // len(others), 256)
    for start in range(0, len(row), step):
        at = by_row[start : start + step]
        distinct, copy_of = np.unique(row[at], return_inverse=True)
        distances = metric.distances(points[distinct], others).round(9)[copy_of]
        limit = limits[at, None]
        limit_id = limit_ids[at, None]
        comes_first = np.where(
            other_ids < limit_id,
            distances <= limit,
            (distances < limit) & (other_ids != limit_id),
        )
        counts[at] = comes_first.sum(axis=1)
    return counts


def _nearest_in_tile(
    asking: pa.Table, offered: pa.Table, k: int, metric: Metric
) -> pa.Table:
    """For each cell of ``asking``, its ``k`` nearest other cells of ``offered`` within its ``bound``."""
    offered = offered.sort_by("neighbor_id")
    cell_ids = asking["cell_id"].to_numpy()
    target_ids = offered["neighbor_id"].to_numpy()
    points, others = (
        metric.coordinates(side["vector"].combine_chunks())
        for side in (asking, offered)
    )
    row, column, distance = nearest_rows(
        points, others, cell_ids, target_ids, k, metric, asking["bound"].to_numpy()
    )
    columns = {
        "cell_id": cell_ids[row],
        "neighbor_id": target_ids[column],
        "distance": distance,
    }
    return pa.table({"scope": asking["scope"].take(row), **columns})


def _over_tiles(
    queries: DataFrame, targets: DataFrame, compare: Callable, schema: str
) -> DataFrame:
    """Let ``compare`` meet every query row, with all its columns, with every tile of targets in its region."""
    tiling = broadcast_if_small(
        queries.select(*REGION, lit(True).alias("is_query"))
        .union(targets.select(*REGION, lit(False)))
        .groupBy(*REGION)
        .agg(
            ceil(count_if("is_query") / TILE_QUERIES).alias("tile_rows"),
            ceil(count_if(~col("is_query")) / TILE_TARGETS).alias("tile_columns"),
        )
        .filter(least("tile_rows", "tile_columns") > 0)
        .checkpoint()
    )
    # Tiles are small in bytes but heavy in arithmetic, so they are counted and dealt out to the tasks in turn.
    n_tiles = tiling.agg(F.sum(col("tile_rows") * col("tile_columns"))).first()[0] or 1
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_tiles, max(2 * cores, n_tiles // 16), 100 * cores)
    tile = col("tile_row") * col("tile_columns") + col("tile_column")
    tile_key = [pmod(F.hash(*REGION) + tile, lit(n_tasks)).cast("int"), *REGION, tile]

    carried = queries.drop(*REGION).columns
    query_tiles = (
        queries.join(tiling, REGION)
        .withColumn("tile_row", pmod(xxhash64("cell_id", "region"), col("tile_rows")))
        .withColumn("tile_column", explode(sequence(lit(0), col("tile_columns") - 1)))
        .select(*tile_key, *carried)
        .toDF("task", *REGION, "tile", *carried)
    )
    target_tiles = (
        targets.join(tiling, REGION)
        .withColumn(
            "tile_column", pmod(xxhash64("cell_id", "region"), col("tile_columns"))
        )
        .withColumn("tile_row", explode(sequence(lit(0), col("tile_rows") - 1)))
        .select(*tile_key, "cell_id", "vector")
        .toDF("task", *REGION, "tile", "neighbor_id", "vector")
    )
    return (
        query_tiles.repartitionById(n_tasks, "task")
        .groupBy("task", *REGION, "tile")
        .cogroup(
            target_tiles.repartitionById(n_tasks, "task").groupBy(
                "task", *REGION, "tile"
            )
        )
        .applyInArrow(compare, schema)
    )


def _vector_bytes(metric: Metric) -> Column:
    """The size of a point's ``vector``."""
    return 8 * F.size("vector") if metric.width is None else octet_length("vector")


def _query_groups(queries: DataFrame, metric: Metric, state_bytes: int) -> DataFrame:
    """The stored ``queries`` in partitions of nearby ones that fit into a task, with ``state_bytes`` for each cell.

    For each of its scopes, a partition has rows that list the ``queries``, and one row without any.
    """
    piece_rows = TILE_QUERIES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scope, runs in sorted_runs(batches, "scope"):
            for piece in chain.from_iterable(
                _pieces(run["query"], piece_rows) for run in runs
            ):
                listed = pa.ListArray.from_arrays([0, len(piece)], piece)
                yield pa.record_batch({"scope": [scope], "queries": listed})
            yield pa.record_batch(
                {"scope": [scope], "queries": pa.nulls(1, listed.type)}
            )

    n_queries, n_bytes = queries.agg(
        F.count("*"), F.sum(_vector_bytes(metric) + MAX_CHILDREN + state_bytes)
    ).first()
    shared_out = min(
        n_queries // TILE_QUERIES,
        GROUPS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism,
    )
    n_groups = max(shared_out, (n_bytes or 0) // GROUP_BYTES + 1)
    carried = queries.drop(*REGION).schema
    return (
        queries.filter(isnotnull("scope"))
        .repartitionByRange(n_groups, *REGION, "cell_id")
        .sortWithinPartitions("scope")
        .select("scope", struct(*carried.names).alias("query"))
        .mapInArrow(pack, f"scope string, queries array<{carried.simpleString()}>")
        .checkpoint()
    )


def _tree_shards(
    targets: DataFrame, levels: list[DataFrame], metric: Metric
) -> tuple[DataFrame, bool]:
    """The ``targets`` as tiles in stored partitions of bounded size, and whether any scope spans several of those.

    For each of its scopes, a partition has an opening row without a ``level``, and then, depth first, its tiles
    with the nodes of the tree above them.
    """
    depth = len(levels)
    earlier = Window.partitionBy("scope").orderBy("region", "part")
    n_parts = ceil(F.count("*") / (2 * REGION_CELLS))
    parts = (
        targets.groupBy(*REGION)
        .agg(
            n_parts.alias("n_parts"),
            (F.sum(_vector_bytes(metric) + 8) / n_parts).alias("n_bytes"),
        )
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumn("shard", floor(F.sum("n_bytes").over(earlier) / SHARD_BYTES))
        .checkpoint()
    )
    n_bytes, last_shard = parts.agg(F.sum("n_bytes"), F.max("shard")).first()
    n_shards = int((n_bytes or 0) // SHARD_BYTES) + 1
    shard = pmod(F.hash("scope") + col("shard"), lit(n_shards)).cast("int")
    homes = broadcast_if_small(parts.select(*REGION, "part", shard.alias("shard")))

    nodes = (
        targets.join(
            broadcast_if_small(
                parts.filter(col("part") == 0).select(*REGION, "n_parts")
            ),
            REGION,
        )
        .withColumn("part", pmod(xxhash64("cell_id", "region"), col("n_parts")))
        .repartition(*REGION, "part")
        .groupBy(*REGION, "part")
        .agg(collect_list(struct("cell_id", "vector")).alias("tile"))
        .join(homes, [*REGION, "part"])
        .select("shard", *REGION, "tile", lit(depth).alias("level"))
        .unionByName(
            homes.select("shard", "scope").distinct(), allowMissingColumns=True
        )
    )
    for level, centers in enumerate(levels):
        ancestor = expr(f"region div {MAX_CHILDREN ** (depth - level)}").alias("region")
        above = (
            homes.select("shard", "scope", ancestor).distinct().join(centers, REGION)
        )
        nodes = nodes.unionByName(
            above.withColumn("level", lit(level)), allowMissingColumns=True
        )
    start = col("region") * F.pow(lit(MAX_CHILDREN), depth - col("level")).cast("long")
    shards = nodes.repartitionById(n_shards, "shard").sortWithinPartitions(
        "scope", start.asc_nulls_first(), "level"
    )
    return shards.drop("shard").checkpoint(), bool(last_shard)


def _over_groups(
    groups: DataFrame, shards: DataFrame, work: Callable, schema: str
) -> DataFrame:
    """For every group and shard, call ``work`` with each scope, its queries, and an iterator over its tree's rows.

    A Cartesian join pairs stored partitions without a shuffle. In it, a scope's opening row fetches the queries, and
    every later row passes once, with the group's empty row. Those rows are never in memory together.
    """

    def passing(rows: Iterator[pa.StructScalar]) -> Iterator[pa.StructScalar]:
        for row in rows:
            if row["queries"].is_valid:
                raise RuntimeError(
                    "The searching cells must arrive before the tiles that they meet."
                )
            yield row

    def each_scope(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scope, runs in sorted_runs(batches, "scope"):
            rows = chain.from_iterable(run.to_struct_array() for run in runs)
            held = []
            first = []
            for row in rows:
                if not row["queries"].is_valid:
                    first.append(row)
                    break
                held.append(row["queries"].values)
            asking = pa.RecordBatch.from_struct_array(pa.concat_arrays(held))
            held.clear()
            yield from work(scope, asking, passing(chain(first, rows)))

    meet = (col("scope") == col("of_scope")) & (isnull("level") == isnotnull("queries"))
    paired = shards.join(
        groups.withColumnRenamed("scope", "of_scope").hint("shuffle_replicate_nl"), meet
    )
    return paired.drop("of_scope").mapInArrow(each_scope, schema)


def _pieces(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Consecutive pieces of at most ``size`` rows."""
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _over_reach(
    groups: DataFrame,
    shards: DataFrame,
    depth: int,
    metric: Metric,
    reach: float,
    compare: Callable,
    schema: str,
) -> DataFrame:
    """Let every query meet the targets of all regions within its ``bound``, in a tree of ``depth`` levels.

    ``compare`` gets a scope, a group of its queries and their meetings with one shard's tiles. A meeting is some rows
    of the group, their coordinates, and the coordinates and sorted ids of the tile.
    """
    fan_out, piece_rows = MAX_CHILDREN, TILE_QUERIES

    def visited_children(
        asking: pa.RecordBatch, rows: np.ndarray, node: pa.StructScalar
    ) -> np.ndarray:
        visits = []
        for at in _pieces(rows, piece_rows):
            positions = metric.coordinates(asking["vector"].take(at))
            children = node["centers"].values.to_numpy().reshape(-1, positions.shape[1])
            squared = _squared_distances(positions, children)
            radii = metric.radius(asking["bound"].to_numpy()[at])
            visits.append(
                _children_in_reach(
                    squared, children, node["clearances"].values, radii, reach
                )
            )
        return np.vstack(visits)

    def meetings(asking: pa.RecordBatch, passing: Iterator) -> Iterator[tuple]:
        path = {}

        def visitors(level: int, region: int) -> np.ndarray:
            if level == 0:
                return np.arange(len(asking))
            parent, child = divmod(region, fan_out)
            divided, rows, visits = path.get(level - 1, (None, None, None))
            return (
                rows[visits[:, child]]
                if divided == parent
                else visitors(level - 1, parent)
            )

        for node in passing:
            level, region = node["level"].as_py(), node["region"].as_py()
            rows = visitors(level, region)
            if len(rows) and level < depth:
                path[level] = region, rows, visited_children(asking, rows, node)
            elif len(rows):
                ids, vectors = node["tile"].values.sort(by="cell_id").flatten()
                others = metric.coordinates(vectors)
                for at in _pieces(rows, piece_rows):
                    yield at, metric.coordinates(
                        asking["vector"].take(at)
                    ), others, ids.to_numpy()

    def work(
        scope: str, asking: pa.RecordBatch, passing: Iterator
    ) -> Iterator[pa.RecordBatch]:
        return compare(scope, asking, meetings(asking, passing))

    return _over_groups(groups, shards, work, schema)


def _nearest_in_meetings(
    scope: str,
    asking: pa.RecordBatch,
    meetings: Iterator[tuple],
    k: int,
    metric: Metric,
) -> Iterator[pa.RecordBatch]:
    """The ranked ``k`` nearest of all that each cell meets. Its bound shrinks as nearer cells turn up."""
    cell_ids = asking["cell_id"].to_numpy().astype(np.int64)
    bounds = asking["bound"].to_numpy().copy()
    best = np.full((len(asking), k), np.nan)
    best_ids = np.zeros((len(asking), k), dtype=np.int64)
    for rows, points, others, ids in meetings:
        row, column, distance = nearest_rows(
            points, others, cell_ids[rows], ids, k, metric, bounds[rows]
        )
        if len(row):
            improved, first, owner = np.unique(
                rows[row], return_index=True, return_inverse=True
            )
            seat = k + np.arange(len(row)) - first[owner]
            room = ((0, 0), (0, seat.max() + 1 - k))
            rivals, rival_ids = np.pad(
                best[improved], room, constant_values=np.nan
            ), np.pad(best_ids[improved], room)
            rivals[owner, seat], rival_ids[owner, seat] = distance, ids[column]
            kept = np.lexsort((rival_ids, rivals.round(9)))[:, :k]
            best[improved], best_ids[improved] = (
                np.take_along_axis(part, kept, 1) for part in (rivals, rival_ids)
            )
            bounds[improved] = np.fmin(bounds[improved], best[improved, -1])

    for rows in _pieces(np.arange(len(asking)), CHUNK_DISTANCES // k + 1):
        row, rank = np.nonzero(~np.isnan(best[rows]))
        row = rows[row]
        columns = {
            "cell_id": cell_ids[row],
            "neighbor_id": best_ids[row, rank],
            "distance": best[row, rank],
        }
        ranks = (rank + 1).astype(np.int32)
        yield pa.record_batch(
            {"scope": pa.repeat(scope, len(row)), **columns, "neighbor_rank": ranks}
        )


def _bounds_at_home(
    queries: DataFrame, targets: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Each query's ``bound``: the distance of the ``k``-th nearest in its own region, if that holds so many."""

    def measure(asking: pa.Table, offered: pa.Table) -> pa.Table:
        found = _nearest_in_tile(asking, offered, k, metric)
        starts = np.sort(np.unique(found["cell_id"].to_numpy(), return_index=True)[1])
        offsets = np.append(starts, len(found)).astype(np.int32)
        distances = pa.ListArray.from_arrays(
            offsets, found["distance"].combine_chunks()
        )
        return (
            found.select(["scope", "cell_id"])
            .take(starts)
            .append_column("distances", distances)
        )

    asking = queries.withColumn("bound", lit(float("inf")))
    measured = _over_tiles(
        asking, targets, measure, "scope string, cell_id long, distances array<double>"
    )
    kth = get(sort_array(flatten(collect_list("distances"))), k - 1)
    return (
        measured.repartition("scope", "cell_id")
        .groupBy("scope", "cell_id")
        .agg(kth.alias("bound"))
    )


def nearest_in_regions(
    queries: DataFrame, targets: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """For each row of ``queries``, the ``k`` nearest other targets of its scope and ``region`` within its ``bound``."""
    return _over_tiles(
        queries,
        targets,
        lambda own, tile: _nearest_in_tile(own, tile, k, metric),
        NEIGHBOR_SCHEMA,
    )


def closest(candidates: DataFrame, k: int) -> DataFrame:
    """Each cell's first ``k`` candidates with their ``neighbor_rank``, by distance at 9 decimals and then by id."""
    closest_first = Window.partitionBy("scope", "cell_id").orderBy(
        rint(col("distance") * 1e9), "neighbor_id"
    )
    return candidates.withColumn(
        "neighbor_rank", row_number().over(closest_first)
    ).filter(col("neighbor_rank") <= k)


def nearest_cells(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    metric: Metric = EUCLIDEAN,
    reach: float = 1.0,
    known: DataFrame | None = None,
) -> DataFrame:
    """Each query's ``k`` nearest targets other than itself, by distance at 9 decimals and then cell id.

    Returns scope, cell_id, neighbor_id, distance and neighbor_rank (from 1). The search is exact at
    ``reach`` 1. A smaller reach skips the regions that only the rim of a cell's search radius touches,
    which in many dimensions are most regions and hold few of the neighbors.

    The radius is the distance of the ``k``-th nearest in the cell's own region. Given ``known`` neighbors in the
    form of the result, it is that of their ``k``-th instead, and the result is at least as good as they are.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    root = lit(0).cast("long")
    # Among equal vectors only the smallest ids can be chosen, so a crowd of copies shrinks before any shuffle.
    copy_no = row_number().over(
        Window.partitionBy(xxhash64("vector"), "scope", "vector").orderBy("cell_id")
    )
    if queries is targets:
        # Cells that search among themselves are routed to their regions only once.
        queries, levels = _divide(queries, metric, REGION_CELLS, MIN_SEARCH_REGIONS)
        targets = (
            queries.withColumn("copy_no", copy_no)
            .filter(col("copy_no") <= k + 1)
            .drop("copy_no")
            .checkpoint()
        )
    else:
        targets = targets.select("scope", "cell_id", "vector", copy_no.alias("copy_no"))
        targets, levels = _divide(
            targets.filter(col("copy_no") <= k + 1),
            metric,
            REGION_CELLS,
            MIN_SEARCH_REGIONS,
        )
        queries = queries.select(
            "scope", root.alias("region"), "cell_id", "vector"
        ).checkpoint()
        for centers in levels:
            queries = _descend(queries, centers, metric)

    cell = ["scope", "cell_id"]
    if known is not None:
        bounds = known.filter(col("neighbor_rank") == k).select(
            *cell, col("distance").alias("bound")
        )
    elif levels:
        bounds = _bounds_at_home(queries, targets, k, metric)
    else:
        unbounded = queries.withColumn("bound", lit(float("inf")))
        return closest(
            nearest_in_regions(unbounded, targets, k, metric), k
        ).checkpoint()

    asking = stored(
        queries.join(bounds.hint("merge"), cell, "left").fillna(float("inf"), ["bound"])
    )
    if levels:
        compare = partial(_nearest_in_meetings, k=k, metric=metric)
        schema = f"{NEIGHBOR_SCHEMA}, neighbor_rank int"
        shards, is_split = _tree_shards(targets, levels, metric)
        found = _over_reach(
            _query_groups(asking, metric, 16 * k),
            shards,
            len(levels),
            metric,
            reach,
            compare,
            schema,
        )
        found = closest(found, k) if is_split else found
    else:
        found = nearest_in_regions(asking, targets, k, metric)
    if known is not None:
        offers = (
            found.drop("neighbor_rank")
            .unionByName(known.drop("neighbor_rank"))
            .repartition(*cell)
        )
        found = closest(
            offers.groupBy(*cell, "neighbor_id").agg(
                F.min("distance").alias("distance")
            ),
            k,
        )
    return stored(found)


def pair_distances(pairs: DataFrame, vectors: DataFrame, metric: Metric) -> DataFrame:
    """Add to ``pairs`` (cell_id, neighbor_id) their ``distance``. ``vectors`` holds every cell's ``vector``."""

    @arrow_udf("double")
    def distance(left: pa.Array, right: pa.Array) -> pa.Array:
        pieces = []
        for start in range(0, len(left), TILE_QUERIES):
            points, others = (
                metric.coordinates(side[start : start + TILE_QUERIES])
                for side in (left, right)
            )
            pieces.append(metric.paired(points, others, *np.diag_indices(len(points))))
        return pa.array(np.concatenate(pieces))

    vectors = vectors.select("cell_id", "vector").hint("merge")
    both = pairs.join(vectors.toDF("neighbor_id", "other"), "neighbor_id").join(
        vectors, "cell_id"
    )
    return both.select(*pairs.columns, distance("vector", "other").alias("distance"))


def neighbor_ranks(
    pairs: DataFrame, vectors: DataFrame, targets: DataFrame, metric: Metric
) -> DataFrame:
    """Add to a few ``pairs`` per cell (scope, cell_id, neighbor_id) their ``distance`` and exact ``neighbor_rank``.

    The rank is the neighbor's place among all ``targets`` of the scope, in the order of ``nearest_cells``. The pairs'
    own distances bound the search, and a tile only counts the targets that come first, without listing them.
    ``vectors`` holds every cell's ``vector``.
    """

    def count(asking: pa.Table, offered: pa.Table) -> pa.Table:
        points, others = (
            metric.coordinates(side["vector"].combine_chunks())
            for side in (asking, offered)
        )
        rivals = asking["rivals"].combine_chunks()
        row = pc.list_parent_indices(rivals).to_numpy()
        ids, limits = (field.to_numpy() for field in rivals.flatten().flatten())
        counts = count_nearer_rows(
            points, others, offered["neighbor_id"].to_numpy(), row, limits, ids, metric
        )
        owners = {name: asking[name].take(row) for name in ("scope", "cell_id")}
        return pa.table(
            {**owners, "neighbor_id": ids, "distance": limits, "n_nearer": counts}
        )

    def count_in_meetings(
        scope: str, asking: pa.RecordBatch, meetings: Iterator[tuple]
    ) -> Iterator[pa.RecordBatch]:
        rivals = asking["rivals"]
        ids, limits = (field.to_numpy() for field in rivals.flatten().flatten())
        seats = pa.ListArray.from_arrays(rivals.offsets, np.arange(len(ids)))
        counts = np.zeros(len(ids), dtype=np.int64)
        for rows, points, others, other_ids in meetings:
            met = seats.take(rows)
            row = met.value_parent_indices().to_numpy()
            at = met.flatten().to_numpy()
            counts[at] += count_nearer_rows(
                points, others, other_ids, row, limits[at], ids[at], metric
            )
        cell_ids = (
            asking["cell_id"].cast(pa.int64()).take(rivals.value_parent_indices())
        )
        columns = {
            "cell_id": cell_ids,
            "neighbor_id": ids,
            "distance": limits,
            "n_nearer": counts,
        }
        yield pa.record_batch({"scope": pa.repeat(scope, len(ids)), **columns})

    vectors = vectors.select("cell_id", "vector").hint("merge")
    listed = collect_list(struct("neighbor_id", "distance")).cast(
        "array<struct<id long, distance double>>"
    )
    visits = (
        pair_distances(pairs, vectors, metric)
        .groupBy("cell_id", "scope", lit(0).cast("long").alias("region"))
        .agg(listed.alias("rivals"), F.max("distance").alias("bound"))
        .join(vectors, "cell_id")
        .checkpoint()
    )
    targets, levels = _divide(
        targets.join(vectors, "cell_id"), metric, REGION_CELLS, MIN_SEARCH_REGIONS
    )
    schema = f"{NEIGHBOR_SCHEMA}, n_nearer long"
    if levels:
        groups, (shards, _) = _query_groups(
            visits, metric, state_bytes=0
        ), _tree_shards(targets, levels, metric)
        counted = _over_reach(
            groups, shards, len(levels), metric, 1.0, count_in_meetings, schema
        )
    else:
        counted = _over_tiles(visits, targets, count, schema)
    rank = F.sum("n_nearer") + 1
    return counted.groupBy("scope", "cell_id", "neighbor_id", "distance").agg(
        rank.alias("neighbor_rank")
    )
