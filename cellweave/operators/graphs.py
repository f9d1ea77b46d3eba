"""Shared nearest neighbor (SNN) graphs of cells and modularity-based clustering."""

import logging
import math
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    create_map,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cellweave.functions.blocks import get_block_partition_count
from cellweave.functions.counts import NUM_SALTS, broadcast_if_small, salted_join
from cellweave.functions.hashed_search import build_knn_graph
from cellweave.functions.search import (
    APPROXIMATE_REACH,
    select_embedded_cells,
    assign_locality_blocks,
)
from cellweave.functions.storage import (
    CSV_NO_TRIM_OPTIONS,
    ensure_checkpoint_dir,
    resolve_output_dir,
    materialize,
)

log = logging.getLogger(__name__)

N_NEIGHBORS = 20
# Edges are pruned when the Jaccard similarity of the two neighbor sets is below 1 / this value.
PRUNE_THRESHOLD_DENOMINATOR = 15
RESOLUTIONS = (0.3, 1.0)

# Salt the join key of any neighbor that appears in more than this many neighbor sets.
HOLDERS_PER_SALT = 1024

BLOCK_NODES = 2048
# Number of sequential batches in which the nodes of a block are moved.
N_MOVE_GROUPS = 16
N_NODE_ORDERINGS = 4
# Clustering has converged when the total modularity gain proposed by all blocks is below this value.
MIN_MODULARITY_GAIN = 1e-7

BLOCK_KEY = ["resolution", "block"]
PACKED_LINK_DTYPE = np.dtype([("source", "<i4"), ("target", "<i4"), ("weight", "<f8")])
LEADER_SCHEMA = "resolution double, community long, leader long"
PROPOSAL_SCHEMA = "resolution double, block long, modularity double, gain double, node array<long>, choice array<long>"


class CellGraph(NamedTuple):
    """An SNN graph. Each node is identified by its smallest cell ID, and most nodes contain a single cell."""

    members: DataFrame  # cell_id, node
    nodes: DataFrame  # cell_id and vector of each node's first cell
    edges: DataFrame  # cell_a, cell_b, weight; both endpoints are node IDs


class BlockGraph(NamedTuple):
    """The outgoing links of one block, excluding self-loops. Nodes that never appear in ``source`` are fixed."""

    source: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    degree: np.ndarray  # weighted degree in the full graph
    penalty: float  # resolution / total weight of the full graph

    def gain(self, old_labels: np.ndarray, new_labels: np.ndarray) -> float:
        """Return the modularity gain between two community assignments, scaled by the total graph weight."""
        is_moved = old_labels != new_labels
        internal_delta = (new_labels[self.source] == new_labels[self.target]).astype(
            int
        ) - (old_labels[self.source] == old_labels[self.target])
        weight_delta = (
            self.weight * is_moved[self.source] * (2 - is_moved[self.target])
        ) @ internal_delta
        old_volume, new_volume = (
            np.bincount(community, self.degree, len(self.degree))
            for community in (old_labels, new_labels)
        )
        return weight_delta - self.penalty * (
            (new_volume - old_volume) @ (new_volume + old_volume)
        )


class ClusteringState(NamedTuple):
    """Clustering state between refinement iterations."""

    labels: DataFrame
    moves: DataFrame  # each block's proposed moves for the next iteration
    modularity: dict[float, float]  # keyed by resolution
    best: dict[
        float, Row
    ]  # the highest-gain block for each resolution that has not converged


def build_neighbor_sets(
    points: DataFrame, reach: float = 1.0, hashed: bool = False
) -> DataFrame:
    """Return each cell's 20 nearest neighbors, including the cell itself at rank 1."""
    neighbors = build_knn_graph(points, N_NEIGHBORS - 1, reach=reach, hashed=hashed)
    self_neighbors = points.select(
        "cell_id",
        col("cell_id").alias("neighbor_id"),
        lit(1).alias("neighbor_rank"),
        lit(0.0).alias("distance"),
    )
    return self_neighbors.unionByName(
        neighbors.drop("scope").withColumn("neighbor_rank", col("neighbor_rank") + 1)
    )


def build_shared_neighbor_edges(neighbor_sets: DataFrame) -> DataFrame:
    """Build edges weighted by the Jaccard similarity of the cells' neighbor sets, pruning weak edges.

    This is a set-similarity join with prefix filtering. Sets are sorted by ascending neighbor
    frequency, and each pair is emitted only for its first shared neighbor. An edge requires several
    shared neighbors, so the high-frequency neighbors at the end of a set are not needed as join keys.
    """
    set_size = neighbor_sets.agg(F.max("neighbor_rank")).first()[0] or 1
    min_shared = math.ceil(2 * set_size / (PRUNE_THRESHOLD_DENOMINATOR + 1))
    neighbor_frequencies = neighbor_sets.groupBy("neighbor_id").agg(
        F.count("*").alias("n_holders")
    )
    prefixes = (
        neighbor_sets.join(neighbor_frequencies, "neighbor_id")
        .groupBy("cell_id")
        .agg(
            sort_array(collect_list(struct("n_holders", "neighbor_id"))).alias(
                "ordered"
            )
        )
        .checkpoint()
        .select(
            "cell_id",
            col("ordered.neighbor_id").alias("members"),
            inline(F.slice("ordered", 1, set_size - min_shared + 1)),
        )
    )
    n_salts = ceil(col("n_holders") / HOLDERS_PER_SALT)
    salt = col("salt")
    other_salt = col("other_salt")
    join_keys = ["neighbor_id", "low", "high"]
    # Both sides of the self-join reuse this shuffle. Each row is replicated to every salt pair containing its salt.
    salted_prefixes = (
        prefixes.withColumn("salt", pmod(xxhash64("cell_id"), n_salts))
        .withColumn("other_salt", explode(sequence(lit(0), n_salts - 1)))
        .withColumns(
            {"low": least(salt, other_salt), "high": greatest(salt, other_salt)}
        )
        .select(*join_keys, "cell_id", "members", "salt")
        .repartition(*join_keys)
    )
    left, right = (
        salted_prefixes.toDF(*join_keys, f"cell_{side}", f"set_{side}", f"salt_{side}")
        for side in "ab"
    )
    shared = col("shared")
    n_shared = size("shared")
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(col("cell_a") < col("cell_b"))
        .filter(col("salt_a") + col("salt_b") == col("low") + col("high"))
        # The single-element explode prevents the optimizer from inlining the intersection into each predicate.
        .withColumn("shared", explode(array(array_intersect("set_a", "set_b"))))
        .filter((n_shared >= min_shared) & (get(shared, 0) == col("neighbor_id")))
        .select(
            "cell_a",
            "cell_b",
            n_shared.alias("n_shared"),
            (n_shared / (2 * set_size - n_shared)).alias("weight"),
        )
    )


def to_directed_links(edges: DataFrame) -> DataFrame:
    """Expand undirected ``edges`` into (source, target, weight) rows, one per direction."""
    forward = struct(col("cell_a").alias("source"), col("cell_b").alias("target"))
    reverse = struct(col("cell_b").alias("source"), col("cell_a").alias("target"))
    return edges.select(inline(array(forward, reverse)), "weight")


def build_collapsed_graph(
    points: DataFrame, reach: float = APPROXIMATE_REACH
) -> CellGraph:
    """Build the SNN graph, collapsing large groups of cells with duplicate vectors.

    Cells with identical vectors, such as all empty cells, would form a clique. Duplicates after the
    first 20 are interchangeable, so they are collapsed into one node with their summed weights. This
    preserves modularity and the leading eigenvectors and keeps the graph size linear in the number of cells.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("cell_id")
    )
    nodes = (
        points.select("scope", "cell_id", "vector", duplicate_rank.alias("copy_no"))
        .filter(col("copy_no") <= N_NEIGHBORS + 1)
        .checkpoint()
    )
    # Salt the join to the representative cells to avoid skew: a large fraction of cells may share one vector.
    salted = points.select(
        "cell_id", "vector", pmod(F.hash("cell_id"), lit(NUM_SALTS)).alias("salt")
    )
    representatives = nodes.filter(col("copy_no") > N_NEIGHBORS).select(
        "vector", col("cell_id").alias("stand_in")
    )
    members = (
        salted.join(
            salted.drop("cell_id").distinct().join(representatives, "vector"),
            ["vector", "salt"],
            "left",
        )
        .select("cell_id", least("cell_id", "stand_in").alias("node"))
        .checkpoint()
    )

    collapsed_sizes = (
        members.groupBy("node")
        .agg(F.count("*").cast("double").alias("size"))
        .filter(col("size") > 1)
    )
    collapsed_sizes = broadcast_if_small(collapsed_sizes.checkpoint())
    duplicate_similarity = (N_NEIGHBORS - 1) / (N_NEIGHBORS + 1)
    self_loops = collapsed_sizes.select(
        col("node").alias("cell_a"),
        col("node").alias("cell_b"),
        (col("size") * (col("size") - 1) / 2 * duplicate_similarity).alias("weight"),
    )
    edges = (
        build_shared_neighbor_edges(build_neighbor_sets(nodes, reach))
        .join(collapsed_sizes.toDF("cell_a", "size_a"), "cell_a", "left")
        .join(collapsed_sizes.toDF("cell_b", "size_b"), "cell_b", "left")
        .fillna(1.0, ["size_a", "size_b"])
        .select(
            "cell_a",
            "cell_b",
            (col("weight") * col("size_a") * col("size_b")).alias("weight"),
        )
    )
    return CellGraph(
        members,
        nodes.select("cell_id", "vector"),
        edges.unionByName(self_loops).checkpoint(),
    )


def _find_best_moves(
    source: np.ndarray,
    target_community: np.ndarray,
    weight: np.ndarray,
    community: np.ndarray,
    degree: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes whose move increases modularity and their best neighboring communities, by descending gain."""
    n_nodes = len(degree)
    volume = np.bincount(community, degree, n_nodes)
    pair_keys, pair_idx = np.unique(
        source * n_nodes + target_community, return_inverse=True
    )
    node, candidate = np.divmod(pair_keys, n_nodes)
    pair_weight = np.bincount(pair_idx, weight)
    is_current = candidate == community[node]

    current_score = np.bincount(
        node, pair_weight * is_current, n_nodes
    ) - penalty * degree * (volume[community] - degree)
    gain = (
        pair_weight - penalty * degree[node] * volume[candidate] - current_score[node]
    )
    improving_idx = np.flatnonzero((gain > 0) & ~is_current)
    improving_idx = improving_idx[np.argsort(-gain[improving_idx], kind="stable")]
    best_idx = improving_idx[
        np.sort(np.unique(node[improving_idx], return_index=True)[1])
    ]
    return node[best_idx], candidate[best_idx]


def _move_nodes(block: BlockGraph, community: np.ndarray, seed: int) -> np.ndarray:
    """Move batches of nodes to their best neighboring communities until no move increases modularity.

    Simultaneous moves can cancel each other's gains. In that case only the higher-gain half is retried, so
    every accepted step increases modularity and the loop terminates.
    """
    source, target, weight, degree, penalty = block
    batch_ids = (
        np.random.default_rng(seed).permutation(len(degree))[source] % N_MOVE_GROUPS
    )
    batches = [
        (source[batch_ids == i], target[batch_ids == i], weight[batch_ids == i])
        for i in np.unique(batch_ids)
    ]
    converged = False
    while not converged:
        converged = True
        for src, dst, batch_weights in batches:
            moved_nodes, new_communities = _find_best_moves(
                src, community[dst], batch_weights, community, degree, penalty
            )
            while len(moved_nodes):
                proposed = community.copy()
                proposed[moved_nodes] = new_communities
                # Links to unmoved nodes appear here in only one direction, so count them twice.
                internal_delta = (proposed[src] == proposed[dst]).astype(int) - (
                    community[src] == community[dst]
                )
                weight_delta = (
                    batch_weights * (1 + (proposed[dst] == community[dst]))
                ) @ internal_delta
                old_volume, new_volume = (
                    np.bincount(labels, degree, len(degree))
                    for labels in (community, proposed)
                )
                if (
                    weight_delta
                    > penalty * ((new_volume - old_volume) @ (new_volume + old_volume))
                    + 0.5
                ):
                    community, converged = proposed, False
                    break
                moved_nodes, new_communities = (
                    moved_nodes[: len(moved_nodes) // 2],
                    new_communities[: len(moved_nodes) // 2],
                )
    return community


def _merge_within_blocks(
    links: DataFrame, total_weight: float, n_blocks: int
) -> DataFrame:
    """Merge one level's communities within each block, mapping each ``community`` to its ``leader``.

    The result depends on node order, so each block tries several orderings and keeps the highest modularity.
    """

    def merge_block(block: pa.Table) -> pa.Table:
        resolution = block["resolution"][0]
        weight = block["weight"].to_numpy()
        nodes, source = np.unique(block["source"].to_numpy(), return_inverse=True)
        target = np.minimum(np.searchsorted(nodes, block["target"]), len(nodes) - 1)
        is_internal = (nodes[target] == block["target"].to_numpy()) & (source != target)
        degree = np.bincount(source, weight)
        penalty = resolution.as_py() / total_weight

        graph = BlockGraph(
            source[is_internal],
            target[is_internal],
            weight[is_internal],
            degree,
            penalty,
        )
        singleton_labels = np.arange(len(nodes))
        candidates = (
            _move_nodes(graph, singleton_labels, seed)
            for seed in range(N_NODE_ORDERINGS)
        )
        community = max(
            candidates, key=lambda labels: graph.gain(singleton_labels, labels)
        )
        _, first_node_idx, community_idx = np.unique(
            community, return_index=True, return_inverse=True
        )
        leaders = nodes[first_node_idx][community_idx]
        return pa.table(
            {
                "resolution": pa.repeat(resolution, len(nodes)),
                "community": nodes,
                "leader": leaders,
            }
        )

    partitioned_links = links.repartition(
        get_block_partition_count(links.sparkSession, n_blocks), *BLOCK_KEY
    )
    return partitioned_links.groupBy(*BLOCK_KEY).applyInArrow(
        merge_block, LEADER_SCHEMA
    )


def _pack_blocks(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Pack each block into one row: its sorted endpoint ``nodes`` and serialized ``links`` that index into them."""

    def pack_block(block: pa.Table) -> pa.Table:
        nodes, endpoint_idx = np.unique(
            np.concatenate([block["source"], block["target"]]), return_inverse=True
        )
        packed = np.rec.fromarrays(
            [*np.split(endpoint_idx, 2), block["weight"].to_numpy()],
            dtype=PACKED_LINK_DTYPE,
        )
        return pa.table(
            {name: block[name][:1] for name in BLOCK_KEY}
            | {"nodes": [nodes], "links": [packed.tobytes()]}
        )

    links_by_block = links.join(
        labels.select(*BLOCK_KEY, col("node").alias("source")), "source"
    ).groupBy(*BLOCK_KEY)
    return materialize(
        links_by_block.applyInArrow(
            pack_block, "resolution double, block long, nodes array<long>, links binary"
        )
    )


def _propose_moves(
    blocks: DataFrame, block_nodes: DataFrame, labels: DataFrame, total_weight: float
) -> DataFrame:
    """Compute each block's ``modularity`` contribution and its best moves with all other blocks held fixed.

    Moves may target any community and are returned as parallel arrays ``node`` and ``choice`` with their total ``gain``.
    """

    def propose_block_moves(block: pa.Table, block_communities: pa.Table) -> pa.Table:
        nodes = block["nodes"][0].values.to_numpy()
        links = np.frombuffer(block["links"][0].as_buffer(), PACKED_LINK_DTYPE)
        source = links["source"].astype(np.int64)
        target = links["target"].astype(np.int64)
        weight = links["weight"]
        block_communities = block_communities.sort_by("community")
        community_ids = block_communities["community"].to_numpy()
        volume = block_communities["volume"].to_numpy()
        members = block_communities["members"].combine_chunks()
        community_idx = members.value_parent_indices().to_numpy()[
            np.argsort(members.flatten().to_numpy())
        ]
        degree = np.bincount(source, weight, len(nodes))
        penalty = block["resolution"][0].as_py() / total_weight
        modularity = weight @ (
            community_idx[source] == community_idx[target]
        ) - penalty * (degree @ volume[community_idx])

        # Collapse each community's members outside this block into one additional fixed node.
        is_external = np.bincount(source, minlength=len(nodes)) == 0
        collapsed_idx = np.where(
            is_external, len(nodes) + community_idx, np.arange(len(nodes))
        )
        n_nodes = len(nodes) + len(community_ids)
        pair_keys, pair_idx = np.unique(
            (source * n_nodes + collapsed_idx[target])[source != target],
            return_inverse=True,
        )
        degree = np.append(
            degree, volume - np.bincount(community_idx, degree, len(community_ids))
        )
        graph = BlockGraph(
            *np.divmod(pair_keys, n_nodes),
            np.bincount(pair_idx, weight[source != target]),
            degree,
            penalty,
        )

        old_labels = np.append(community_idx, np.arange(len(community_ids)))
        new_labels = _move_nodes(graph, old_labels, seed=0)
        moved_nodes = np.flatnonzero(old_labels != new_labels)
        metrics = {
            "modularity": [modularity / total_weight],
            "gain": [graph.gain(old_labels, new_labels) / total_weight],
        }
        moves = {
            "node": [nodes[moved_nodes]],
            "choice": [community_ids[new_labels[moved_nodes]]],
        }
        return pa.table({name: block[name] for name in BLOCK_KEY} | metrics | moves)

    # Aggregate per block before joining the volumes so that a large community does not become a hot key.
    volumes = labels.groupBy("resolution", "community").agg(
        F.sum("degree").alias("volume")
    )
    block_communities = (
        block_nodes.join(
            labels.select("resolution", "node", "community"), ["resolution", "node"]
        )
        .groupBy(*BLOCK_KEY, "community")
        .agg(collect_list("node").alias("members"))
        .join(volumes, ["resolution", "community"])
        .withColumnsRenamed({"resolution": "of_resolution", "block": "of_block"})
    )
    cogrouped = blocks.groupBy(*BLOCK_KEY).cogroup(
        block_communities.groupBy("of_resolution", "of_block")
    )
    return materialize(cogrouped.applyInArrow(propose_block_moves, PROPOSAL_SCHEMA))


def refine_communities(
    links: DataFrame, labels: DataFrame, total_weight: float
) -> DataFrame:
    """Move nodes between communities across the full graph until convergence. Modularity never decreases.

    ``labels`` maps each linked ``node`` to its ``community`` and ``block`` per ``resolution``. Blocks propose moves
    independently, and all proposals are applied if they improve global modularity enough. If they conflict, the
    update is retried with only the blocks whose hash matches the best block's in the lowest bit, then the lowest
    two bits, and so on. A single block's moves cannot conflict, so every iteration improves modularity.

    Links are partitioned by block once and persisted. Each iteration shuffles only the labels of the nodes that
    a block references, and a single pass both evaluates the previous moves and proposes the next ones.
    """
    packed = _pack_blocks(links, labels)
    block_nodes = packed.select(*BLOCK_KEY, explode("nodes").alias("node"))
    blocks = packed.repartition(
        get_block_partition_count(links.sparkSession, packed.count()), *BLOCK_KEY
    ).persist()
    degrees = links.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )

    def evaluate_labels(labels: DataFrame) -> ClusteringState:
        labels = materialize(labels)
        moves = _propose_moves(blocks, block_nodes, labels, total_weight)
        metrics = moves.groupBy("resolution").agg(
            F.sum("modularity"), F.sum("gain"), F.max(struct("gain", "block"))
        )
        metrics = metrics.toDF("resolution", "modularity", "promised", "best").collect()
        best_blocks = {
            row.resolution: row.best
            for row in metrics
            if row.promised >= MIN_MODULARITY_GAIN
        }
        return ClusteringState(
            labels,
            moves,
            {row.resolution: row.modularity for row in metrics},
            best_blocks,
        )

    def apply_moves(state: ClusteringState, iteration: int) -> ClusteringState:
        best_block_map = create_map(
            *(
                lit(value)
                for key, best in state.best.items()
                for value in (key, best.block)
            )
        )
        best_block = best_block_map[col("resolution")].cast("long")
        hash_xor = xxhash64(lit(iteration), "block").bitwiseXOR(
            xxhash64(lit(iteration), best_block)
        )
        for n_bits in range(64):
            selected_moves = state.moves.filter(
                best_block.isNotNull() & (hash_xor.bitwiseAND(2**n_bits - 1) == 0)
            )
            updates = selected_moves.select(
                "resolution", inline(arrays_zip("node", "choice"))
            )
            joined = state.labels.join(updates, ["resolution", "node"], "left")
            next_state = evaluate_labels(
                joined.withColumn("community", coalesce("choice", "community")).drop(
                    "choice"
                )
            )
            if all(
                next_state.modularity[key] - state.modularity[key] >= best.gain / 2
                for key, best in state.best.items()
            ):
                return next_state
        raise RuntimeError("Even the moves of a single block did not raise modularity.")

    current_state = evaluate_labels(labels.join(degrees, "node", "left"))
    for iteration in count():
        log.info(
            "Modularity after %d rounds of moves: %s",
            iteration,
            current_state.modularity,
        )
        if not current_state.best:
            blocks.unpersist()
            return current_state.labels.drop("degree")
        current_state = apply_moves(current_state, iteration)


def louvain(graph: CellGraph, resolutions: Sequence[float]) -> DataFrame:
    """Run Louvain clustering at each resolution, numbering clusters from 0 by descending size.

    Each level partitions the graph into blocks of nearby nodes, assigns communities within each block,
    and contracts them into the nodes of the next level. Gains use full-graph degrees and no community
    spans two blocks, so blocks cannot conflict and modularity increases monotonically. Blocks are
    reassigned at every level so that communities can merge across earlier block boundaries. Once a level
    produces no merges, individual nodes are moved between clusters across the full graph until convergence.
    """
    # Integer-valued weights sum exactly in any order, which keeps the moves deterministic across runs.
    links = to_directed_links(graph.edges).withColumn(
        "weight", rint(col("weight") * 2**16)
    )
    total_weight = links.agg(F.sum("weight")).first()[0]

    resolution_col = explode(
        lit([float(resolution) for resolution in resolutions])
    ).alias("resolution")
    labels = graph.nodes.select(
        resolution_col, col("cell_id").alias("node"), col("cell_id").alias("community")
    )
    contracted_links = links.select(resolution_col, "source", "target", "weight")
    # Use the leader node's vector as the position of its community.
    leader_nodes = graph.nodes.select(resolution_col, "cell_id", "vector")
    n_leaders = graph.nodes.count() * len(resolutions)
    for level in count():
        points = leader_nodes.withColumn("scope", col("resolution").cast("string"))
        blocks = assign_locality_blocks(points, BLOCK_NODES, seed=level).select(
            col("scope").cast("double").alias("resolution"),
            col("cell_id").alias("source"),
            "block",
        )
        if level == 0:
            labels = labels.join(
                blocks.withColumnRenamed("source", "node"), ["resolution", "node"]
            )
        block_links = contracted_links.join(
            broadcast_if_small(blocks), ["resolution", "source"]
        )
        leaders = materialize(
            _merge_within_blocks(
                block_links, total_weight, n_leaders // BLOCK_NODES + len(resolutions)
            )
        )
        is_leader = col("community") == col("leader")
        n_leaders, n_merged = leaders.agg(
            count_if(is_leader), count_if(~is_leader)
        ).first()
        if not n_merged:
            break
        labels = labels.join(leaders, ["resolution", "community"], "left").select(
            "resolution",
            "node",
            "block",
            coalesce("leader", "community").alias("community"),
        )
        leader_ids = leaders.filter(is_leader).select("resolution", "leader")
        leader_nodes = graph.nodes.join(
            leader_ids.withColumnRenamed("leader", "cell_id"), "cell_id"
        )
        contracted_links = (
            contracted_links.join(
                leaders.toDF("resolution", "source", "new_source"),
                ["resolution", "source"],
            )
            .join(
                leaders.toDF("resolution", "target", "new_target"),
                ["resolution", "target"],
            )
            .groupBy(
                "resolution",
                col("new_source").alias("source"),
                col("new_target").alias("target"),
            )
            .agg(F.sum("weight").alias("weight"))
            .checkpoint()
        )
    labels = (
        refine_communities(links, materialize(labels), total_weight)
        if total_weight
        else labels
    )

    members = salted_join(graph.members, labels, "node").checkpoint()
    size_rank_window = Window.partitionBy("resolution").orderBy(
        col("cluster_size").desc(), "first_cell"
    )
    clusters = (
        members.groupBy("resolution", "community")
        .agg(F.count("*").alias("cluster_size"), F.min("cell_id").alias("first_cell"))
        .withColumn("cluster_id", row_number().over(size_rank_window) - 1)
    )
    assignments = members.join(
        broadcast_if_small(clusters.checkpoint()), ["resolution", "community"]
    )
    return assignments.select("resolution", "cell_id", "cluster_id", "cluster_size")


def compute_modularity_terms(graph: CellGraph, labels: DataFrame) -> DataFrame:
    """Compute both terms of modularity = inside - resolution * expected for each partition of the graph.

    ``labels`` has one row per cell and ``partition`` with a non-null ``group``. The cells of a collapsed node may
    belong to different groups, so each edge contributes to ``inside`` in proportion to its same-group cell pairs.
    """
    node_group_counts = broadcast_if_small(
        graph.members.join(labels, "cell_id")
        .groupBy("node", "partition", "group")
        .count()
        .join(graph.members.groupBy("node").agg(F.count("*").alias("size")), "node")
        .checkpoint()
    )
    is_self_loop = (col("cell_a") == col("cell_b")).cast("int")
    pair_fraction = (
        col("in_a")
        / col("size_a")
        * (col("in_b") - is_self_loop)
        / (col("size_b") - is_self_loop)
    )
    internal_weights = (
        graph.edges.join(
            node_group_counts.toDF("cell_a", "partition", "group", "in_a", "size_a"),
            "cell_a",
        )
        .join(
            node_group_counts.toDF("cell_b", "partition", "group", "in_b", "size_b"),
            ["cell_b", "partition", "group"],
        )
        .groupBy("partition")
        .agg(F.sum(2 * col("weight") * pair_fraction).alias("inner"))
    )

    degrees = (
        to_directed_links(graph.edges)
        .groupBy(col("source").alias("node"))
        .agg(F.sum("weight").alias("degree"))
    )
    volume = col("volume")
    total_volume = col("total")
    return (
        degrees.join(node_group_counts, "node")
        .groupBy("partition", "group")
        .agg(F.sum(col("degree") * col("count") / col("size")).alias("volume"))
        .groupBy("partition")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum(volume).alias("total"),
            F.sum(volume * volume).alias("squares"),
        )
        .join(internal_weights, "partition", "left")
        .fillna(0.0, ["inner"])
        .withColumns(
            {
                "inside": col("inner") / total_volume,
                "expected": col("squares") / (total_volume * total_volume),
            }
        )
    )


def nearest_neighbors(
    spark: SparkSession,
    data_dir: str,
    reduction: str | None = None,
    dimensions: int = 0,
    hashed: bool = False,
) -> DataFrame:
    """Return each cell's 20 exact nearest neighbors in the batch-corrected embedding or another ``reduction``.

    ``dimensions`` keeps only the leading components. With ``hashed``, a hash-based search first bounds the exact one.
    """
    points = select_embedded_cells(
        spark.read.parquet(f"{data_dir}/cells.parquet"), reduction, dimensions
    )
    return build_neighbor_sets(points, hashed=hashed)


def approximate_neighbors(
    spark: SparkSession,
    data_dir: str,
    reach: float = APPROXIMATE_REACH,
    reduction: str | None = None,
    dimensions: int = 0,
) -> DataFrame:
    """Return 20 approximate nearest neighbors per cell, searching only the closest regions of the embedding.

    Intended for very large atlases. ``reach=0`` uses hash-based search instead, which is linear in the number of cells.
    """
    points = select_embedded_cells(
        spark.read.parquet(f"{data_dir}/cells.parquet"), reduction, dimensions
    )
    return build_neighbor_sets(points, reach).select(
        "cell_id", "neighbor_rank", "neighbor_id", "distance"
    )


def shared_neighbor_graph(
    spark: SparkSession,
    data_dir: str,
    reduction: str | None = None,
    dimensions: int = 0,
    reach: float = 1.0,
) -> DataFrame:
    """Return cell pairs weighted by the Jaccard similarity of their neighbor sets, which are exact when ``reach=1``.

    The search uses the embedding or another ``reduction``, optionally truncated to its first ``dimensions`` components.
    """
    points = select_embedded_cells(
        spark.read.parquet(f"{data_dir}/cells.parquet"), reduction, dimensions
    )
    return build_shared_neighbor_edges(build_neighbor_sets(points, reach))


def graph_communities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resolutions: Sequence[float] = RESOLUTIONS,
    reduction: str | None = None,
    reach: float = APPROXIMATE_REACH,
    dimensions: int = 0,
) -> DataFrame:
    """Clusters of the embedded cells at each resolution. Writes their number and quality to ``modularity.csv``.

    With a ``reach`` of 1 the graph is built from exact neighbors, and with 0 from hashed ones.
    """
    output_dir = resolve_output_dir(spark, output_dir, "graph_communities")
    points = select_embedded_cells(
        spark.read.parquet(f"{data_dir}/cells.parquet"), reduction, dimensions
    )

    graph = build_collapsed_graph(points, reach)
    clusters = louvain(graph, resolutions).checkpoint()

    labels = clusters.select(
        "cell_id",
        col("resolution").alias("partition"),
        col("cluster_id").alias("group"),
    )
    modularity_terms = compute_modularity_terms(graph, labels).withColumnRenamed(
        "partition", "resolution"
    )
    (
        clusters.groupBy("resolution")
        .agg((F.max("cluster_id") + 1).alias("n_clusters"))
        .join(modularity_terms, "resolution", "left")
        .withColumn("modularity", col("inside") - col("resolution") * col("expected"))
        .select("resolution", "n_clusters", "modularity")
        .write.csv(
            f"{output_dir}/modularity.csv",
            mode="overwrite",
            header=True,
            **CSV_NO_TRIM_OPTIONS,
        )
    )
    return clusters


def partition_modularity(
    spark: SparkSession, data_dir: str, resolutions: Sequence[float] = RESOLUTIONS
) -> DataFrame:
    """Compute graph modularity by cell type, dataset and sample. Cell types should score high and batches low."""
    ensure_checkpoint_dir(spark)
    points = select_embedded_cells(spark.read.parquet(f"{data_dir}/cells.parquet"))

    labels = points.unpivot(
        "cell_id", ["cell_type", "dataset", "sample_id"], "partition", "group"
    )
    # Null labels form their own group; the prefix prevents collisions with non-null labels.
    labels = labels.withColumn("group", concat_ws(":", lit("group"), "group"))
    return (
        compute_modularity_terms(build_collapsed_graph(points, reach=1.0), labels)
        .withColumn(
            "resolution",
            explode(lit([float(resolution) for resolution in resolutions])),
        )
        .select(
            col("partition").alias("group_kind"),
            "resolution",
            "n_groups",
            (col("inside") - col("resolution") * col("expected")).alias("modularity"),
        )
    )
