"""Infer ligand-receptor signaling between cell types using the law of mass action (Jin et al., 2021).

Only two steps process cell-level data: computing signaling gene quartiles per cell type, and recomputing them
under permuted labels. Downstream steps operate on cell types and interactions. Every job accepts a different
``group_column``, such as the cluster ID, whose values are cast to strings and used as the cell types.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    first,
    floor,
    isnull,
    least,
    lit,
    log,
    pmod,
    product,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cellweave.functions.blocks import (
    GLOBAL_SCOPE,
    block_to_dense,
    iter_rows,
    build_matrix_blocks,
)
from cellweave.functions.counts import (
    MAX_GROUPS,
    broadcast_if_small,
    collect_bounded,
    normalize_counts,
)
from cellweave.functions.ranks import exact_quantiles, with_running_total, value_bucket
from cellweave.functions.storage import (
    CSV_NO_TRIM_OPTIONS,
    ensure_checkpoint_dir,
    resolve_output_dir,
    glob_paths,
)
from cellweave.operators.markers import (
    compute_fold_changes,
    compute_group_averages,
    build_group_gene_grid,
    rank_sum_test,
)

ROLES = ("ligands", "receptors", "agonists", "antagonists", "co_stim", "co_inhib")
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
TRIMEAN_WEIGHTS = {"q1": 0.25, "q2": 0.5, "q3": 0.25}
HALF_SATURATION = 0.5
MAX_OVEREXPRESSION_P = 0.05
LINK_KEY = ["source_type", "target_type", "interaction"]

N_PERMUTATIONS = 100
MAX_LINK_P = 0.05
VALUES_PER_CHUNK = 8192
CELLS_PER_PERMUTATION_BUCKET = 64

NETWORK_SMOOTHING_WEIGHT = 0.5
MAX_SIGNALING_GENES = 5_000
DAMPING = 0.85
# Each unit of work covers one source and this many targets. Its max-flow problems are vectorized, in batches of
# roughly this many capacity matrix elements.
FLOW_TARGETS_PER_GROUP = 16
MAX_FLOW_BATCH_ELEMENTS = 2**18


def select_signaling_genes(lr_pairs: DataFrame, genes: DataFrame) -> DataFrame:
    """Return the known genes that appear in at least one interaction, in any role."""
    member_genes = lr_pairs.unpivot([], list(ROLES), "role", "members").select(
        explode("members").alias("gene")
    )
    return genes.select("gene").join(member_genes, "gene", "left_semi")


def explode_interaction_members(lr_pairs: DataFrame, genes: DataFrame) -> DataFrame:
    """Return one row per interaction, role and known gene, dropping interactions with missing subunits."""
    role = col("role")
    interaction_window = Window.partitionBy("interaction")
    is_missing_subunit = role.isin("ligands", "receptors") & isnull("is_known")
    return (
        lr_pairs.unpivot(["interaction", "pathway"], list(ROLES), "role", "members")
        .select(
            "interaction",
            "pathway",
            "role",
            explode(array_distinct(array_compact("members"))).alias("gene"),
        )
        .join(genes.select("gene", lit(True).alias("is_known")), "gene", "left")
        .withColumns(
            {
                "n_ligands": count_if(role == "ligands").over(interaction_window),
                "n_receptors": count_if(role == "receptors").over(interaction_window),
                "n_missing": count_if(is_missing_subunit).over(interaction_window),
            }
        )
        .where(
            col("is_known")
            & (least("n_ligands", "n_receptors") > 0)
            & (col("n_missing") == 0)
        )
        .drop("is_known", "n_missing")
        .checkpoint()
    )


def filter_overexpressed_interactions(
    counts: DataFrame, cells: DataFrame, members: DataFrame
) -> DataFrame:
    """Return interactions with a ligand and a receptor that are each significantly overexpressed in some cell type."""
    role = col("role")
    subunits = members.where(role.isin("ligands", "receptors"))
    averages = compute_group_averages(counts, cells, subunits.select("gene").distinct())
    test_results = rank_sum_test(
        counts, compute_fold_changes(averages).where(col("avg_log2fc") > 0).checkpoint()
    )
    return (
        subunits.join(
            test_results.where(col("p_val") < MAX_OVEREXPRESSION_P), "gene", "left_semi"
        )
        .groupBy("interaction", "pathway")
        .agg(
            count_if(role == "ligands").cast("int").alias("n_ligands_over"),
            count_if(role == "receptors").cast("int").alias("n_receptors_over"),
        )
        .where(least("n_ligands_over", "n_receptors_over") > 0)
    )


def compute_group_trimeans(
    counts: DataFrame, cells: DataFrame, genes: DataFrame
) -> DataFrame:
    """Compute quartiles and the trimean per ``group`` and gene, including zeros, scaled by the maximum ``logn``."""
    max_logn = counts.agg(F.max("logn")).first()[0] or 1.0
    values = counts.withColumn("value", col("logn") / max_logn)
    trimean = sum(col(name) * weight for name, weight in TRIMEAN_WEIGHTS.items())
    quartiles = exact_quantiles(
        values,
        build_group_gene_grid(cells, genes).checkpoint(),
        ["group", "gene"],
        QUARTILES,
    )
    return quartiles.select(
        "group", "gene", "n_cells", *QUARTILES, trimean.alias("trimean")
    )


def _hill_response(value: Column) -> Column:
    """Apply the Hill function, which rises from 0 toward 1 and equals 0.5 at ``HALF_SATURATION``."""
    return value / (HALF_SATURATION + value)


def _compute_sender_receiver_levels(
    trimeans: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute ligand and receptor levels and the cofactor multiplier per permutation, interaction and cell type.

    Only positive trimeans are needed: a complex requires every subunit, and an unexpressed cofactor multiplies by 1.
    """
    role, level = col("role"), col("trimean")

    def complex_level(role_name: str) -> Column:
        has_all_subunits = count_if(role == role_name) == first(f"n_{role_name}")
        return when(has_all_subunits, exp(avg(when(role == role_name, log(level)))))

    co_receptor = when(role == "co_stim", 1 + level).when(
        role == "co_inhib", 1 / (1 + level)
    )
    cofactor = when(role == "agonists", 1 + _hill_response(level)).when(
        role == "antagonists", 1 - _hill_response(level)
    )
    levels = (
        trimeans.where(level > 0)
        .join(members, "gene")
        .groupBy("shuffle", "interaction", "pathway", "group")
        .agg(
            complex_level("ligands").alias("ligand"),
            (complex_level("receptors") * product(co_receptor.otherwise(1.0))).alias(
                "receptor"
            ),
            product(cofactor.otherwise(1.0)).alias("factor"),
        )
        .checkpoint()
    )
    senders = levels.drop("receptor").withColumnsRenamed(
        {"group": "source_type", "factor": "source_factor"}
    )
    receivers = levels.drop("ligand", "pathway").withColumnsRenamed(
        {"group": "target_type", "factor": "target_factor"}
    )
    return senders.dropna(), receivers.dropna()


def _link_probability() -> Column:
    """Return the link probability expression for a joined sender-receiver row."""
    return (
        _hill_response(col("ligand") * col("receptor"))
        * col("source_factor")
        * col("target_factor")
    )


def compute_link_probabilities(
    counts: DataFrame, cells: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute ``prob`` per interaction, from each ligand-expressing to each receptor-expressing cell type."""
    trimeans = compute_group_trimeans(counts, cells, members.select("gene").distinct())
    senders, receivers = _compute_sender_receiver_levels(
        trimeans.withColumn("shuffle", lit(0)), members
    )
    links = senders.join(receivers, ["shuffle", "interaction"])
    return links.select(*LINK_KEY, "pathway", _link_probability().alias("prob"))


def _generate_permutation_keys(cell_ids: np.ndarray, seed: int) -> np.ndarray:
    """Generate a pseudo-random 64-bit sort key per permutation and cell. SplitMix64 keeps keys unique across cells."""
    state = cell_ids.astype(np.uint64)[None, :]
    for salt in np.random.default_rng(seed).integers(
        2**64, size=(2, N_PERMUTATIONS, 1), dtype=np.uint64
    ):
        state = state + salt
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state.view(np.int64)


def _compute_permutation_boundaries(
    cells: DataFrame, group_sizes: list[Row], seed: int
) -> np.ndarray:
    """Find the boundary keys that split the sorted cells into cell types in each permutation.

    Sort keys are recomputed rather than stored. The first pass builds a histogram of their leading bits to find
    each boundary's bucket and offset. The second pass sorts only those buckets.
    """
    *group_starts, n_cells = accumulate(row.n_cells for row in group_sizes)
    bits = min((n_cells // CELLS_PER_PERMUTATION_BUCKET).bit_length() + 1, 16)

    def generate_bucketed_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sort_keys = _generate_permutation_keys(batch["cell_id"].to_numpy(), seed)
        leading_bits = (sort_keys >> (64 - bits)) + 2 ** (bits - 1)
        return (
            np.arange(N_PERMUTATIONS)[:, None] * 2**bits + leading_bits
        ).ravel(), sort_keys.ravel()

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_PERMUTATIONS << bits, dtype=np.int64)
        for batch in batches:
            np.add.at(counts, generate_bucketed_keys(batch)[0], 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    cell_ids = cells.select("cell_id")
    histogram = (
        cell_ids.mapInArrow(count_keys, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
        .sort_by("bucket")
    )
    buckets, counts = (column.to_numpy() for column in histogram.columns)
    positions = (
        n_cells * np.arange(N_PERMUTATIONS)[:, None]
        + np.array(group_starts, dtype=np.int64)
    ).ravel()
    bucket_indices = np.searchsorted(counts.cumsum(), positions, side="right")
    boundary_buckets = buckets[bucket_indices]
    offsets = positions - (counts.cumsum() - counts)[bucket_indices]

    def filter_boundary_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_ids, sort_keys = generate_bucketed_keys(batch)
            yield pa.record_batch({"bucket": bucket_ids, "draw": sort_keys}).filter(
                np.isin(bucket_ids, boundary_buckets)
            )

    def select_boundaries(bucket: pa.Table) -> pa.Table:
        return bucket.sort_by("draw").take(
            offsets[boundary_buckets == bucket["bucket"][0].as_py()]
        )

    schema = "bucket long, draw long"
    boundaries = (
        cell_ids.mapInArrow(filter_boundary_buckets, schema)
        .groupBy("bucket")
        .applyInArrow(select_boundaries, schema)
        .toArrow()
    )
    sorted_boundaries = boundaries.sort_by(
        [("bucket", "ascending"), ("draw", "ascending")]
    )
    return (
        sorted_boundaries["draw"].to_numpy().reshape(N_PERMUTATIONS, len(group_starts))
    )


def _build_trimean_terms(group_sizes: list[Row]) -> pa.Table:
    """Express each cell type's trimean as a weighted sum of order statistics, indexed in descending order."""
    terms = []
    for type_no, (group, n_cells) in enumerate(group_sizes):
        for name, probability in QUARTILES.items():
            lower_rank, fraction = divmod((n_cells - 1) * probability, 1)
            for rank, interpolation_weight in (
                (int(lower_rank), 1 - fraction),
                (int(lower_rank) + 1, fraction),
            ):
                weight = interpolation_weight * TRIMEAN_WEIGHTS[name]
                if weight:
                    terms.append(
                        {
                            "type_no": type_no,
                            "group": group,
                            "place": n_cells - 1 - rank,
                            "weight": weight,
                        }
                    )
    return pa.Table.from_pylist(terms)


def _assign_sorted_chunks(values: DataFrame, n_cells: int) -> DataFrame:
    """Add a ``chunk`` column that splits each gene's values, in descending order, into chunks of bounded size."""
    value = col("value")
    value_counts = values.groupBy("gene", "value").count()
    value_counts = with_running_total(
        value_counts,
        ["gene"],
        -value_bucket(value, lit(n_cells)),
        [value.desc()],
        "count",
    )
    # Tied values can be assigned to any chunk that overlaps their rank range.
    position = col("before") + pmod(xxhash64("cell_id"), col("count"))
    return values.join(value_counts, ["gene", "value"]).select(
        *values.columns, floor(position / VALUES_PER_CHUNK).alias("chunk")
    )


def compute_permuted_trimeans(
    counts: DataFrame, cells: DataFrame, genes: DataFrame, seed: int
) -> DataFrame:
    """Compute the trimeans of ``genes`` for 100 cell type label permutations without replicating the matrix.

    Each permutation sorts cells by a random key and assigns labels in that order, so a few boundary keys
    define it and any task can label any cell. Each gene's values are split once into sorted chunks. The first
    pass counts cells per permutation and cell type in each chunk, running totals locate the chunk containing
    each quartile, and the second pass looks up those values.
    """
    group_sizes = collect_bounded(
        cells.groupBy("group").agg(count("*").alias("n_cells")), MAX_GROUPS
    )
    boundaries = _compute_permutation_boundaries(cells, group_sizes, seed)
    terms = cells.sparkSession.createDataFrame(_build_trimean_terms(group_sizes))

    def assign_labels(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sort_keys = _generate_permutation_keys(chunk["cell_id"].to_numpy(), seed)
        labels = np.array(
            [
                np.searchsorted(bounds, row, side="right")
                for bounds, row in zip(boundaries, sort_keys)
            ],
            np.int16,
        )
        return labels, np.array(
            [np.bincount(row, minlength=len(group_sizes)) for row in labels]
        )

    def count_labels(chunk: pa.Table) -> pa.Table:
        _, label_counts = assign_labels(chunk)
        permutation, type_no = np.nonzero(label_counts)
        keys = {
            name: pa.repeat(chunk[name][0], len(permutation))
            for name in ("gene", "chunk")
        }
        return pa.table(
            {
                **keys,
                "shuffle": permutation,
                "type_no": type_no,
                "n": label_counts[permutation, type_no],
            }
        )

    def lookup_values(requests: pa.Table, chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([("value", "descending")])
        labels, label_counts = assign_labels(chunk)
        label_order = np.argsort(labels, axis=1, kind="stable")
        label_starts = label_counts.cumsum(axis=1) - label_counts
        permutation = requests["shuffle"].to_numpy()
        type_no = requests["type_no"].to_numpy()
        indices = label_order[
            permutation,
            label_starts[permutation, type_no] + requests["offset"].to_numpy(),
        ]
        return requests.select(["gene", "shuffle", "group", "weight"]).append_column(
            "value", chunk["value"].take(indices)
        )

    max_logn = counts.agg(F.max("logn")).first()[0]
    values = counts.select("gene", "cell_id", (col("logn") / max_logn).alias("value"))
    values = values.join(broadcast_if_small(genes), "gene", "left_semi")
    chunks = (
        _assign_sorted_chunks(values, sum(row.n_cells for row in group_sizes))
        .checkpoint()
        .groupBy("gene", "chunk")
    )

    n_preceding = F.sum("n").over(
        Window.partitionBy("gene", "shuffle", "type_no").orderBy("chunk")
    ) - col("n")
    return (
        chunks.applyInArrow(
            count_labels, "gene string, chunk long, shuffle long, type_no long, n long"
        )
        .withColumn("earlier", n_preceding)
        .join(broadcast(terms), "type_no")
        .withColumn("offset", col("place") - col("earlier"))
        .where((col("offset") >= 0) & (col("offset") < col("n")))
        .groupBy("gene", "chunk")
        .cogroup(chunks)
        .applyInArrow(
            lookup_values,
            "gene string, shuffle long, group string, weight double, value double",
        )
        .groupBy("shuffle", "group", "gene")
        .agg(F.sum(col("weight") * col("value")).alias("trimean"))
    )


def run_link_permutation_test(
    counts: DataFrame, cells: DataFrame, members: DataFrame, seed: int
) -> DataFrame:
    """Test each link from ``compute_link_probabilities`` by counting label permutations with a higher probability."""
    links = compute_link_probabilities(counts, cells, members).checkpoint()
    if links.isEmpty():
        links_with_counts = links.withColumn("n_higher", lit(0))
    else:
        active_members = members.join(links, "interaction", "left_semi").checkpoint()
        senders, receivers = _compute_sender_receiver_levels(
            compute_permuted_trimeans(counts, cells, active_members, seed),
            active_members,
        )
        exceedance_counts = (
            links.join(senders.drop("pathway"), ["interaction", "source_type"])
            .join(receivers, ["shuffle", "interaction", "target_type"])
            # Use a tolerance so rounding error cannot make a tie with the observed value count as higher.
            .where(_link_probability() > col("prob") * (1 + 1e-12))
            .groupBy(*LINK_KEY)
            .agg(count("*").cast("int").alias("n_higher"))
        )
        links_with_counts = links.join(exceedance_counts, LINK_KEY, "left").fillna(
            0, ["n_higher"]
        )
    p_val = col("n_higher") / N_PERMUTATIONS
    return links_with_counts.withColumns(
        {"p_val": p_val, "is_significant": p_val < MAX_LINK_P}
    )


def smooth_over_network(
    counts: DataFrame, cells: DataFrame, genes: DataFrame, protein_links: DataFrame
) -> DataFrame:
    """Smooth each cell's ``logn`` by network propagation, weighting a gene and the mean of its neighbors equally.

    The steady state is a linear map of a cell's values, so one gene-by-gene matrix is computed for all cells.
    """
    gene_names = [row.gene for row in collect_bounded(genes, MAX_SIGNALING_GENES)]
    indexed_genes = genes.withColumn(
        "gene_no", row_number().over(Window.orderBy("gene")) - 1
    ).checkpoint()
    edges = (
        protein_links.where(col("gene_a") != col("gene_b"))
        .join(indexed_genes.toDF("gene_a", "a"), "gene_a")
        .join(indexed_genes.toDF("gene_b", "b"), "gene_b")
        .select("a", "b")
        .distinct()
        .toArrow()
    )
    adjacency = np.zeros((len(gene_names), len(gene_names)), bool)
    adjacency[edges["a"].to_numpy(), edges["b"].to_numpy()] = True
    adjacency |= adjacency.T
    adjacency |= np.diag(~adjacency.any(axis=1))
    transition = (
        NETWORK_SMOOTHING_WEIGHT * adjacency / adjacency.sum(axis=1, keepdims=True)
    )
    # Sum the geometric series by repeated squaring. Six rounds give 64 terms; the remainder is below machine precision.
    kernel = (1 - NETWORK_SMOOTHING_WEIGHT) * np.eye(len(gene_names))
    for _ in range(6):
        kernel = kernel + transition @ kernel
        transition = transition @ transition
    broadcast_kernel = cells.sparkSession.sparkContext.broadcast(kernel)

    def smooth_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            logn = block_to_dense(block, len(gene_names))
            smoothed = (logn @ broadcast_kernel.value.T).clip(
                0, logn.max(axis=1, keepdims=True, initial=0)
            )
            yield pa.record_batch(
                {
                    "cell_id": np.repeat(block.cell_id, len(gene_names)),
                    "gene": pa.concat_arrays(
                        [pa.array(gene_names, pa.string())] * len(logn)
                    ),
                    "logn": logn.ravel(),
                    "smoothed": smoothed.ravel(),
                }
            )

    entries = counts.join(indexed_genes, "gene").withColumnRenamed("logn", "value")
    blocks = build_matrix_blocks(
        cells.select("cell_id", lit(GLOBAL_SCOPE).alias("scope")), entries
    )
    return blocks.mapInArrow(
        smooth_blocks, "cell_id long, gene string, logn double, smoothed double"
    )


def compute_pathway_contributions(links: DataFrame) -> DataFrame:
    """Compute each interaction's fraction of its pathway's total probability and its rank within the pathway."""
    pathway_window = Window.partitionBy("pathway")
    return (
        links.groupBy("interaction", "pathway")
        .agg(count("*").alias("n_links"), F.sum("prob").alias("total_prob"))
        .withColumn(
            "contribution", col("total_prob") / F.sum("total_prob").over(pathway_window)
        )
        .withColumn(
            "contribution_rank",
            F.rank().over(pathway_window.orderBy(F.round("contribution", 9).desc())),
        )
    )


def pathway_networks(links: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per pathway with all cell ``types`` and the weighted ``edges`` between them."""
    cell_types = [
        row.group
        for row in collect_bounded(cells.select("group").distinct(), MAX_GROUPS)
    ]
    return (
        links.groupBy("pathway", "source_type", "target_type")
        .agg(F.sum("prob").alias("weight"))
        .groupBy("pathway")
        .agg(
            collect_list(struct("source_type", "target_type", "weight")).alias("edges")
        )
        .withColumn("types", lit(cell_types).cast("array<string>"))
    )


def _to_weight_matrix(network) -> np.ndarray:
    """Convert a ``pathway_networks`` row to a weighted adjacency matrix indexed by source and target type."""
    type_to_index = {name: index for index, name in enumerate(network.types)}
    weights = np.zeros((len(type_to_index), len(type_to_index)))
    for edge in network.edges:
        weights[
            type_to_index[edge["source_type"]], type_to_index[edge["target_type"]]
        ] = edge["weight"]
    return weights


def _compute_leading_eigenvector(matrix: np.ndarray) -> np.ndarray:
    """Project the all-ones vector onto a symmetric matrix's leading eigenspace and scale its maximum to 1."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    leading_vectors = eigenvectors[:, eigenvalues >= eigenvalues[-1] * (1 - 1e-10)]
    projection = np.maximum(leading_vectors @ leading_vectors.sum(axis=0), 0)
    return projection / projection.max()


def centralities(networks: DataFrame) -> DataFrame:
    """Compute weighted degree, PageRank, hub, authority and eigenvector centrality per pathway and cell type."""

    def compute_metrics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for network in (row for batch in batches for row in batch.itertuples()):
            weights = _to_weight_matrix(network)
            n = len(weights)
            out_weights = weights.sum(axis=1, keepdims=True)
            transition = np.divide(
                weights, out_weights, out=np.full((n, n), 1 / n), where=out_weights > 0
            )
            yield pd.DataFrame(
                {
                    "pathway": network.pathway,
                    "cell_type": network.types,
                    "out_weight": out_weights.ravel(),
                    "in_weight": weights.sum(axis=0),
                    "page_rank": np.linalg.solve(
                        np.eye(n) - DAMPING * transition.T,
                        np.full(n, (1 - DAMPING) / n),
                    ),
                    "hub": _compute_leading_eigenvector(weights @ weights.T),
                    "authority": _compute_leading_eigenvector(weights.T @ weights),
                    "eigen": _compute_leading_eigenvector(weights + weights.T),
                }
            )

    metrics_schema = "out_weight double, in_weight double, page_rank double, hub double, authority double, eigen double"
    return networks.mapInPandas(
        compute_metrics, f"pathway string, cell_type string, {metrics_schema}"
    )


def _compute_max_flows(residual: np.ndarray, source: int, target: int) -> np.ndarray:
    """Compute the maximum flow for a batch of capacity matrices using vectorized push-relabel.

    Each iteration labels nodes by distance to the target and pushes excess flow down those levels. A node
    either discharges its excess or saturates all its edges to the next level, which increases its distance.
    """
    flows = np.zeros(len(residual))
    unsolved = np.arange(len(residual))
    excess = residual[:, source].copy()
    residual[:, source] = 0
    while len(unsolved):
        has_capacity = residual > 0
        levels = [np.broadcast_to(np.arange(residual.shape[1]) == target, excess.shape)]
        visited = levels[0].copy()
        while (
            level := (has_capacity & levels[-1][:, None]).any(axis=2) & ~visited
        ).any():
            levels.append(level)
            visited |= level

        flows[unsolved] = excess[:, target]
        active = np.flatnonzero(((excess > 0) & visited & ~levels[0]).any(axis=1))
        unsolved = unsolved[active]
        residual = residual[active]
        excess = excess[active]
        for upper, lower in pairwise(level[active] for level in reversed(levels)):
            capacity = np.einsum("bij,bj->bi", residual, lower.astype(float)) * upper
            outflow = np.minimum(excess, capacity)
            edge_flows = (
                residual
                * (outflow / np.where(capacity > 0, capacity, 1))[:, :, None]
                * lower[:, None]
            )
            residual += edge_flows.transpose(0, 2, 1) - edge_flows
            excess = excess - outflow + edge_flows.sum(axis=1)
    return flows


def _compute_relay_flow_losses(networks: DataFrame) -> DataFrame:
    """Compute the drop in maximum flow when each relay ``cell_type`` is removed, per pathway, source and target."""

    def compute_losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for network in (row for batch in batches for row in batch.itertuples()):
            weights, source = _to_weight_matrix(network), network.source
            np.fill_diagonal(weights, 0)
            # A relay needs both incoming and outgoing edges. The first mask is the baseline, with no node removed.
            can_relay = weights.any(axis=0) & weights.any(axis=1)
            for target in network.targets:
                relays = np.setdiff1d(np.flatnonzero(can_relay), [source, target])
                node_masks = np.append(-1, relays)[:, None, None] != np.arange(
                    len(weights)
                )
                mask_batches = np.array_split(
                    node_masks,
                    1 + len(node_masks) * weights.size // MAX_FLOW_BATCH_ELEMENTS,
                )
                baseline_flow, *flows_without_relay = np.concatenate(
                    [
                        _compute_max_flows(weights * masks, source, target)
                        for masks in mask_batches
                    ]
                )
                losses = np.maximum(baseline_flow - np.array(flows_without_relay), 0)
                yield pd.DataFrame(
                    {
                        "pathway": network.pathway,
                        "cell_type": network.types[relays],
                        "loss": losses,
                    }
                )

    def get_node_indices(endpoint: str) -> Column:
        return transform(
            array_distinct(f"edges.{endpoint}"),
            lambda name: array_position("types", name) - 1,
        )

    return (
        networks.withColumn("receivers", get_node_indices("target_type"))
        .withColumn("source", explode(get_node_indices("source_type")))
        .withColumn(
            "first",
            explode(sequence(lit(1), size("receivers"), lit(FLOW_TARGETS_PER_GROUP))),
        )
        .withColumn(
            "targets",
            array_remove(
                F.slice("receivers", col("first"), FLOW_TARGETS_PER_GROUP),
                col("source"),
            ),
        )
        .repartition(
            2 * networks.sparkSession.sparkContext.defaultParallelism,
            "pathway",
            "source",
            "first",
        )
        .mapInPandas(compute_losses, "pathway string, cell_type string, loss double")
    )


def _compute_source_betweenness(weights: np.ndarray, source: int) -> np.ndarray:
    """Compute each node's betweenness contribution from the shortest paths that start at ``source``."""
    lengths = np.divide(
        1, weights, out=np.full_like(weights, np.inf), where=weights > 0
    )
    distance = np.where(np.arange(len(weights)) == source, 0, np.inf)
    for _ in weights:
        distance = np.minimum(distance, (distance[:, None] + lengths).min(axis=0))
    on_path = np.isclose(distance[:, None] + lengths, distance, rtol=1e-9, atol=0) & (
        distance[:, None] < distance
    )
    reachable_nodes = [
        node for node in np.argsort(distance)[1:] if np.isfinite(distance[node])
    ]
    n_paths = (distance == 0).astype(float)
    betweenness = np.zeros(len(weights))
    for node in reachable_nodes:
        n_paths[node] = n_paths @ on_path[:, node]
    for node in reversed(reachable_nodes):
        betweenness += (
            on_path[:, node] * n_paths / max(n_paths[node], 1) * (1 + betweenness[node])
        )
    betweenness[source] = 0
    return betweenness


def _compute_information_centrality(weights: np.ndarray, node: int) -> float:
    """Return the size of a node's undirected component divided by the sum of its effective resistances within it."""
    conductances = weights + weights.T
    in_component = np.arange(len(weights)) == node
    for _ in weights:
        in_component = in_component | conductances[in_component].any(axis=0)
    in_component[node] = False
    # With the node grounded, the diagonal of the inverse Laplacian gives its effective resistance to each other node.
    grounded_laplacian = (np.diag(conductances.sum(axis=1)) - conductances)[
        np.ix_(in_component, in_component)
    ]
    return (
        (in_component.sum() + 1) / np.trace(np.linalg.inv(grounded_laplacian))
        if in_component.any()
        else 0.0
    )


def compute_mediator_centrality(networks: DataFrame) -> DataFrame:
    """Compute betweenness, flow betweenness and information centrality per pathway and cell type.

    Betweenness is a sum over sources, and flow betweenness is a sum over source-target pairs. Spark
    computes these terms in parallel and aggregates them.
    """

    def compute_source_metrics(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for network in (row for batch in batches for row in batch.itertuples()):
            weights = _to_weight_matrix(network)
            source = network.source
            np.fill_diagonal(weights, 0)
            is_source = np.arange(len(weights)) == source
            yield pd.DataFrame(
                {
                    "pathway": network.pathway,
                    "cell_type": network.types,
                    "betweenness": _compute_source_betweenness(weights, source),
                    "information": is_source
                    * _compute_information_centrality(weights, source),
                }
            )

    ensure_checkpoint_dir(networks.sparkSession)
    networks = networks.checkpoint()
    return (
        networks.withColumn("source", explode(sequence(lit(0), size("types") - 1)))
        .repartition(
            networks.sparkSession.sparkContext.defaultParallelism, "pathway", "source"
        )
        .mapInPandas(
            compute_source_metrics,
            "pathway string, cell_type string, betweenness double, information double",
        )
        .unionByName(
            _compute_relay_flow_losses(networks).withColumnRenamed(
                "loss", "flow_betweenness"
            ),
            allowMissingColumns=True,
        )
        .groupBy("pathway", "cell_type")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("betweenness", "flow_betweenness", "information")
            ]
        )
        .fillna(0.0)
    )


def overexpressed_interactions(
    spark: SparkSession, data_dir: str, group_column: str = "cell_type"
) -> DataFrame:
    """Return the interactions whose ligand and receptor are each overexpressed in at least one cell type."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{data_dir}/lr_pairs.parquet")

    labeled_cells = cells.select(
        "cell_id", col(group_column).cast("string").alias("group")
    ).dropna()
    counts = normalize_counts(
        umi_counts,
        labeled_cells,
        genes,
        select_signaling_genes(lr_pairs, genes),
        reused=True,
    )
    members = explode_interaction_members(lr_pairs, genes)
    return filter_overexpressed_interactions(counts, labeled_cells, members)


def network_smoothed_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each cell's signaling gene expression over the protein network to compensate for dropout."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select("cell_id")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{data_dir}/lr_pairs.parquet")
    protein_links = spark.read.parquet(f"{data_dir}/protein_links.parquet")

    signaling_genes = select_signaling_genes(lr_pairs, genes)
    return smooth_over_network(
        normalize_counts(umi_counts, cells, genes, signaling_genes),
        cells,
        signaling_genes,
        protein_links,
    )


def signaling_trimeans(
    spark: SparkSession, data_dir: str, group_column: str = "cell_type"
) -> DataFrame:
    """Compute each signaling gene's trimean per cell type; it is 0 if under about 25% of the cells express the gene."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{data_dir}/lr_pairs.parquet")

    labeled_cells = cells.select(
        "cell_id", col(group_column).cast("string").alias("group")
    ).dropna()
    signaling_genes = select_signaling_genes(lr_pairs, genes)
    counts = normalize_counts(
        umi_counts, labeled_cells, genes, signaling_genes, reused=True
    )
    return compute_group_trimeans(
        counts, labeled_cells, signaling_genes
    ).withColumnRenamed("group", "cell_type")


def communication_probability(
    spark: SparkSession, data_dir: str, group_column: str = "cell_type"
) -> DataFrame:
    """Compute each interaction's probability per cell type pair, accounting for complexes and cofactors."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{data_dir}/lr_pairs.parquet")

    labeled_cells = cells.select(
        "cell_id", col(group_column).cast("string").alias("group")
    ).dropna()
    counts = normalize_counts(
        umi_counts,
        labeled_cells,
        genes,
        select_signaling_genes(lr_pairs, genes),
        reused=True,
    )
    members = explode_interaction_members(lr_pairs, genes)
    return compute_link_probabilities(counts, labeled_cells, members)


def communication_permutation_test(
    spark: SparkSession, data_dir: str, seed: int = 0, group_column: str = "cell_type"
) -> DataFrame:
    """Test each link for significance against 100 permutations of the cell type labels."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{data_dir}/lr_pairs.parquet")

    labeled_cells = cells.select(
        "cell_id", col(group_column).cast("string").alias("group")
    ).dropna()
    counts = normalize_counts(
        umi_counts,
        labeled_cells,
        genes,
        select_signaling_genes(lr_pairs, genes),
        reused=True,
    )
    members = explode_interaction_members(lr_pairs, genes)
    return run_link_permutation_test(counts, labeled_cells, members, seed).drop(
        "pathway"
    )


def pathway_communication(
    spark: SparkSession, data_dir: str, seed: int = 0, group_column: str = "cell_type"
) -> DataFrame:
    """Sum link probabilities per pathway and cell type pair, over all links and over significant links only."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{data_dir}/lr_pairs.parquet")

    labeled_cells = cells.select(
        "cell_id", col(group_column).cast("string").alias("group")
    ).dropna()
    counts = normalize_counts(
        umi_counts,
        labeled_cells,
        genes,
        select_signaling_genes(lr_pairs, genes),
        reused=True,
    )
    members = explode_interaction_members(lr_pairs, genes)
    group_sizes = labeled_cells.groupBy("group").count()
    return (
        run_link_permutation_test(counts, labeled_cells, members, seed)
        .join(group_sizes.toDF("source_type", "source_cells"), "source_type")
        .join(group_sizes.toDF("target_type", "target_cells"), "target_type")
        .groupBy(
            "pathway", "source_type", "target_type", "source_cells", "target_cells"
        )
        .agg(
            count("*").alias("n_links"),
            F.sum("prob").alias("total_prob"),
            F.sum(when(col("is_significant"), col("prob")).otherwise(0.0)).alias(
                "significant_prob"
            ),
        )
    )


def communication_by_tissue(
    spark: SparkSession,
    data_dir: str,
    normal_tissue: str = "Normal",
    group_column: str = "cell_type",
) -> DataFrame:
    """Compare pathway networks between normal tissue and all other tissues, computing each from its own cells."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{data_dir}/lr_pairs.parquet")

    labeled_cells = cells.select(
        "cell_id", "tissue", col(group_column).cast("string").alias("group")
    ).dropna()
    counts = normalize_counts(
        umi_counts,
        labeled_cells,
        genes,
        select_signaling_genes(lr_pairs, genes),
        reused=True,
    )
    members = explode_interaction_members(lr_pairs, genes)
    is_normal = col("tissue") == normal_tissue
    normal_links = compute_link_probabilities(
        counts.where(is_normal), labeled_cells.where(is_normal), members
    )
    other_links = compute_link_probabilities(
        counts.where(~is_normal), labeled_cells.where(~is_normal), members
    )
    return (
        normal_links.withColumnRenamed("prob", "normal")
        .unionByName(
            other_links.withColumnRenamed("prob", "other"), allowMissingColumns=True
        )
        .groupBy("pathway", "source_type", "target_type")
        .agg(
            count("normal").alias("normal_links"),
            count("other").alias("other_links"),
            F.sum("normal").alias("normal_prob"),
            F.sum("other").alias("other_prob"),
        )
        .fillna(0.0)
    )


def interaction_contribution(
    spark: SparkSession, data_dir: str, group_column: str = "cell_type"
) -> DataFrame:
    """Compute each ligand-receptor pair's contribution to its pathway."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{data_dir}/lr_pairs.parquet")

    labeled_cells = cells.select(
        "cell_id", col(group_column).cast("string").alias("group")
    ).dropna()
    counts = normalize_counts(
        umi_counts,
        labeled_cells,
        genes,
        select_signaling_genes(lr_pairs, genes),
        reused=True,
    )
    members = explode_interaction_members(lr_pairs, genes)
    return compute_pathway_contributions(
        compute_link_probabilities(counts, labeled_cells, members)
    )


def pathway_centrality(
    spark: SparkSession, data_dir: str, group_column: str = "cell_type"
) -> DataFrame:
    """Score cell types as senders, receivers and hubs in each pathway."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{data_dir}/lr_pairs.parquet")

    labeled_cells = cells.select(
        "cell_id", col(group_column).cast("string").alias("group")
    ).dropna()
    counts = normalize_counts(
        umi_counts,
        labeled_cells,
        genes,
        select_signaling_genes(lr_pairs, genes),
        reused=True,
    )
    members = explode_interaction_members(lr_pairs, genes)
    return centralities(
        pathway_networks(
            compute_link_probabilities(counts, labeled_cells, members), labeled_cells
        )
    )


def pathway_mediators(
    spark: SparkSession, data_dir: str, group_column: str = "cell_type"
) -> DataFrame:
    """Score cell types as mediators and influencers of signaling in each pathway."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{data_dir}/lr_pairs.parquet")

    labeled_cells = cells.select(
        "cell_id", col(group_column).cast("string").alias("group")
    ).dropna()
    counts = normalize_counts(
        umi_counts,
        labeled_cells,
        genes,
        select_signaling_genes(lr_pairs, genes),
        reused=True,
    )
    members = explode_interaction_members(lr_pairs, genes)
    return compute_mediator_centrality(
        pathway_networks(
            compute_link_probabilities(counts, labeled_cells, members), labeled_cells
        )
    )


def communication_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pathway: str = "VEGF",
    n_receivers: int = 4,
    seed: int = 0,
    group_column: str = "cell_type",
    resource_dir: str | None = None,
) -> DataFrame:
    """Return the count and total weight of significant links for each ordered pair of declared cell types.

    Writes ``cell_report.csv``, ``smoothed_expression``, ``links``, ``pathway_networks``, ``centralities`` and
    ``outgoing.csv``, which scales every sender's edge weights by the global maximum.
    For the selected ``pathway``, also writes ``focus_edges.csv``, which flags edges into the first ``n_receivers``
    declared types, and ``focus_shares.csv``. A non-default ``group_column`` has no declared list, so all its values
    are included. ``resource_dir`` supplies interactions, curated lists and protein links for atlases that lack them.
    Smoothing is skipped if there are no protein links; the network does not depend on it.
    """
    output_dir = resolve_output_dir(spark, output_dir, "communication_network")
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    lr_pairs = spark.read.parquet(f"{resource_dir or data_dir}/lr_pairs.parquet")

    if group_column == "cell_type":
        type_levels = (
            spark.read.parquet(f"{resource_dir or data_dir}/curated_lists.parquet")
            .where(col("list_name") == "type_levels")
            .groupBy(col("entry").alias("cell_type"))
            .agg(F.min("entry_no").alias("level_no"))
        )
    else:
        cells = cells.withColumn("cell_type", col(group_column).cast("string"))
        type_levels = (
            cells.select("cell_type", col(group_column).alias("level_no"))
            .dropna()
            .distinct()
        )
    (
        cells.join(type_levels, "cell_type", "left")
        .agg(
            count("*").alias("n_cells"),
            count_if(isnull("level_no")).alias("n_without_listed_type"),
        )
        .write.csv(
            f"{output_dir}/cell_report.csv",
            mode="overwrite",
            header=True,
            **CSV_NO_TRIM_OPTIONS,
        )
    )

    # Restrict the remaining steps to cells of a declared type.
    labeled_cells = cells.join(type_levels, "cell_type", "left_semi").select(
        "cell_id", col("cell_type").alias("group")
    )
    signaling_genes = select_signaling_genes(lr_pairs, genes).checkpoint()
    counts = normalize_counts(
        umi_counts, labeled_cells, genes, signaling_genes, reused=True
    )
    if protein_link_paths := glob_paths(
        spark, f"{resource_dir or data_dir}/protein_links.parquet"
    ):
        smoothed = smooth_over_network(
            counts,
            labeled_cells,
            signaling_genes,
            spark.read.parquet(*protein_link_paths),
        )
        smoothed.write.parquet(f"{output_dir}/smoothed_expression", mode="overwrite")

    # Test the links of the overexpressed interactions, then aggregate the significant links per pathway.
    members = explode_interaction_members(lr_pairs, genes)
    members = members.join(
        filter_overexpressed_interactions(counts, labeled_cells, members),
        "interaction",
        "left_semi",
    ).checkpoint()
    run_link_permutation_test(counts, labeled_cells, members, seed).write.parquet(
        f"{output_dir}/links", mode="overwrite"
    )
    significant_links = spark.read.parquet(f"{output_dir}/links").where(
        col("is_significant")
    )

    edges = significant_links.groupBy("pathway", "source_type", "target_type").agg(
        count("*").alias("n_links"), F.sum("prob").alias("weight")
    )
    edges.write.parquet(f"{output_dir}/pathway_networks", mode="overwrite")
    networks = pathway_networks(significant_links, labeled_cells)
    centrality_scores = centralities(networks).join(
        compute_mediator_centrality(networks), ["pathway", "cell_type"]
    )
    centrality_scores.write.parquet(f"{output_dir}/centralities", mode="overwrite")

    # Include every ordered pair of cell types in the network, even pairs with no links.
    declared_types = (
        labeled_cells.groupBy(col("group").alias("cell_type"))
        .count()
        .join(type_levels, "cell_type")
    )
    group_sizes = declared_types.select("cell_type", "count")
    cell_types = [
        row.cell_type
        for row in collect_bounded(
            declared_types.select("level_no", "cell_type"), MAX_GROUPS
        )
    ]
    type_pairs = (
        group_sizes.toDF("source_type", "source_cells")
        .withColumn("target_type", explode(lit(cell_types).cast("array<string>")))
        .join(group_sizes.toDF("target_type", "target_cells"), "target_type")
        .checkpoint()
    )
    is_selected_pathway = col("pathway") == pathway
    pair_key = ["source_type", "target_type"]
    (
        type_pairs.join(edges.where(is_selected_pathway), pair_key)
        .withColumn("to_receiver", col("target_type").isin(cell_types[:n_receivers]))
        .write.csv(
            f"{output_dir}/focus_edges.csv",
            mode="overwrite",
            header=True,
            **CSV_NO_TRIM_OPTIONS,
        )
    )
    contributions = compute_pathway_contributions(
        significant_links.where(is_selected_pathway)
    )
    contributions.write.csv(
        f"{output_dir}/focus_shares.csv",
        mode="overwrite",
        header=True,
        **CSV_NO_TRIM_OPTIONS,
    )

    totals = significant_links.groupBy(*pair_key).agg(
        count("*").alias("n_links"), F.sum("prob").alias("weight")
    )
    network = (
        type_pairs.join(totals, pair_key, "left")
        .fillna(0, ["n_links", "weight"])
        .checkpoint()
    )
    (
        network.withColumn(
            "relative_weight",
            try_divide("weight", network.select(F.max("weight")).scalar()),
        )
        .orderBy(*pair_key)
        .write.csv(
            f"{output_dir}/outgoing.csv",
            mode="overwrite",
            header=True,
            **CSV_NO_TRIM_OPTIONS,
        )
    )
    return network
