"""Dense, single-machine reference implementations used to verify the Spark jobs in tests."""

import math
from collections import defaultdict
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


class InputTables:
    """Lazy loader for a directory of input tables, with the count matrix as a dense cells-by-genes DataFrame."""

    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def frame(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.folder}/{name}.parquet")

    def listed(self, name: str) -> dict[str, int]:
        curated_lists = self.frame("curated_lists")
        return (
            curated_lists[curated_lists["list_name"] == name]
            .groupby("entry")["entry_no"]
            .min()
            .to_dict()
        )

    @cached_property
    def cells(self) -> pd.DataFrame:
        return self.frame("cells").set_index("cell_id").sort_index()

    @cached_property
    def counts(self) -> pd.DataFrame:
        umi_totals = (
            self.frame("umi_counts")
            .groupby(["cell_id", "gene"])["umis"]
            .sum()
            .unstack(fill_value=0)
        )
        genes = pd.Index(sorted(self.frame("genes")["gene"]), name="gene")
        return umi_totals.reindex(index=self.cells.index, columns=genes, fill_value=0)

    @cached_property
    def logn(self) -> pd.DataFrame:
        return log_normalize_counts(self.counts)

    @cached_property
    def features(self) -> pd.DataFrame:
        feature_genes = self.listed("features")
        return self.logn[
            [
                gene
                for gene in self.logn
                if gene in feature_genes and not gene.startswith("IG")
            ]
        ]

    @cached_property
    def types(self) -> pd.Series:
        return self.cells["cell_type"].dropna()

    @cached_property
    def embedding(self) -> pd.DataFrame:
        vectors = self.cells["embedding"].dropna()
        vectors = vectors[
            [len(vector) == 30 and np.isfinite(vector).all() for vector in vectors]
        ]
        return pd.DataFrame(np.vstack(vectors).astype(float), vectors.index)


def assert_rows_equal(
    actual: DataFrame | pd.DataFrame, expected, key: list[str], tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same rows. ``expected`` is a DataFrame or tuples in ``actual``'s column order."""
    actual = actual.toPandas() if isinstance(actual, DataFrame) else actual
    if not isinstance(expected, pd.DataFrame):
        expected = pd.DataFrame(list(expected), columns=actual.columns)
    assert len(expected) > 0
    assert sorted(actual.columns) == sorted(expected.columns)
    actual, expected = (
        df[actual.columns]
        .sort_values(key, ignore_index=True)
        .pipe(lambda rows: rows.where(rows.notna(), np.nan))
        for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual,
        expected,
        check_dtype=False,
        check_names=False,
        rtol=tolerance,
        atol=tolerance,
    )


def to_long_format(**matrices: pd.DataFrame) -> pd.DataFrame:
    """Unpivot matrices of the same shape to one row per (row label, column label) pair."""
    return pd.DataFrame(
        {name: matrix.stack(future_stack=True) for name, matrix in matrices.items()}
    ).reset_index()


def log_normalize_counts(counts: pd.DataFrame) -> pd.DataFrame:
    return np.log1p(counts.div(counts.sum(axis=1).clip(lower=1), axis=0) * 10_000)


def standardize(
    values: pd.DataFrame, reference: pd.DataFrame | None = None
) -> pd.DataFrame:
    reference = values if reference is None else reference
    return (
        ((values - reference.mean()) / reference.std().where(reference.nunique() > 1))
        .clip(upper=10)
        .fillna(0)
    )


def fit_dense_pca(
    scaled: pd.DataFrame, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sign-normalized PCA loadings (genes by components) and standard deviations from an exact SVD."""
    _, singular_values, vt = np.linalg.svd(scaled, full_matrices=False)
    components = np.flatnonzero(
        (singular_values >= 1e-4 * singular_values[0]) & (singular_values > 0)
    )[:max_components]
    signs = np.sign(vt[components, np.abs(vt[components]).argmax(axis=1)])
    return vt[components].T * signs, singular_values[components] / math.sqrt(
        max(len(scaled) - 1, 1)
    )


def normalize_rows(values):
    norms = np.linalg.norm(values, axis=1, keepdims=True)
    return values / np.where(norms > 1e-12, norms, np.inf)


def distances(points: pd.DataFrame, other_points: pd.DataFrame) -> pd.DataFrame:
    distance_rows = [
        np.linalg.norm(other_points.to_numpy() - point, axis=1)
        for point in points.to_numpy()
    ]
    return pd.DataFrame(np.array(distance_rows), points.index, other_points.index)


def find_nearest_neighbors(
    distance_matrix: pd.DataFrame, k: int
) -> dict[int, list[int]]:
    """Return each row's ``k`` nearest column ids: itself first, then by distance (rounded to 9 decimals) and id."""
    ids = distance_matrix.columns.to_numpy()
    return {
        cell_id: ids[np.lexsort((ids, row.round(9), ids != cell_id))[:k]].tolist()
        for cell_id, row in zip(distance_matrix.index, distance_matrix.to_numpy())
    }


def shared_neighbor_weights(points: pd.DataFrame) -> pd.DataFrame:
    """Return the dense, pruned Jaccard similarity matrix of the cells' 20-nearest-neighbor sets."""
    adjacency = np.array(
        [
            points.index.isin(neighbors)
            for neighbors in find_nearest_neighbors(
                distances(points, points), 20
            ).values()
        ],
        float,
    )
    intersection = adjacency @ adjacency.T
    union = 2 * adjacency[0].sum() - intersection
    weights = np.where(15 * intersection >= union, intersection / union, 0)
    np.fill_diagonal(weights, 0)
    return pd.DataFrame(weights, points.index, points.index)


def modularity(weights: pd.DataFrame, labels: pd.Series, resolution: float) -> float:
    membership = pd.get_dummies(labels[weights.index], dummy_na=True).to_numpy(float)
    mixing_matrix = (
        membership.T @ weights.to_numpy() @ membership / weights.to_numpy().sum()
    )
    return np.trace(mixing_matrix) - resolution * (mixing_matrix.sum(axis=1) ** 2).sum()


def sequential_louvain(weights: pd.DataFrame, resolution: float) -> pd.Series:
    graph = weights.to_numpy()
    labels = np.arange(len(weights))
    while True:
        degrees = graph.sum(axis=1)
        community = np.arange(len(graph))
        moved = True
        while moved:
            moved = False
            for node in range(len(graph)):
                node_gains = (
                    graph[node] - resolution * degrees[node] * degrees / degrees.sum()
                )
                node_gains[node] = 0
                community_gains = np.bincount(community, node_gains)
                if community_gains.max() > community_gains[community[node]] + 1e-12:
                    community[node], moved = community_gains.argmax(), True
        membership = pd.get_dummies(community).to_numpy(float)
        if membership.shape[1] == len(graph):
            return pd.Series(labels, weights.index)
        graph = membership.T @ graph @ membership
        labels = membership.argmax(axis=1)[labels]


def assert_cluster_quality(
    points: pd.DataFrame, clusters: pd.Series, resolution: float
) -> None:
    """Assert that modularity is at most 0.03 below sequential Louvain's and clusters are numbered largest first."""
    weights = shared_neighbor_weights(points)
    baseline = modularity(weights, sequential_louvain(weights, resolution), resolution)
    assert modularity(weights, clusters, resolution) >= baseline - 0.03
    members = clusters.groupby(clusters).groups
    assert sorted(
        members, key=lambda label: (-len(members[label]), min(members[label]))
    ) == list(range(len(members)))


def trustworthiness(
    distance_matrix: pd.DataFrame, embedding: pd.DataFrame, k: int = 30
) -> float:
    """Score how well the embedding's ``k`` nearest neighbors match those in ``distance_matrix``; 1 is best."""
    n = len(distance_matrix)
    self_mask = np.diag([np.inf] * len(distance_matrix))
    embedding = embedding.loc[distance_matrix.index]
    ranks = (distance_matrix.to_numpy() + self_mask).argsort(axis=1).argsort(axis=1) + 1
    neighbors = (distances(embedding, embedding).to_numpy() + self_mask).argsort(
        axis=1
    )[:, :k]
    return 1 - 2 * np.maximum(
        np.take_along_axis(ranks, neighbors, axis=1) - k, 0
    ).sum() / (k * n * (2 * n - 3 * k - 1))


def cosine_distances(points: pd.DataFrame) -> pd.DataFrame:
    return 1 - normalize_rows(points) @ normalize_rows(points).T


def row_correlations(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Return pairwise Pearson correlations between the rows of two DataFrames, or 0 where undefined."""
    left, right = (
        normalize_rows(df.sub(df.mean(axis=1), axis=0)) for df in (left, right)
    )
    return left @ right.T


def build_variable_gene_table(
    counts: pd.DataFrame, max_genes: int = 2000
) -> pd.DataFrame:
    counts = counts.loc[:, counts.nunique() > 1]
    mean = counts.sum() / len(counts)
    variance = counts.var()
    x = np.log10(mean.to_numpy())
    y = np.log10(variance.to_numpy())
    fitted = {}
    for x0 in set(x):
        distance = np.abs(x - x0)
        radius = np.sort(distance)[math.ceil(0.3 * len(x)) - 1]
        sqrt_weights = np.sqrt(
            np.where(
                distance < radius, 1 - (distance / (radius or 1)) ** 3, distance == 0
            )
            ** 3
        )
        fitted[x0] = np.linalg.lstsq(
            np.vander(x - x0, 3) * sqrt_weights[:, None], y * sqrt_weights
        )[0][2]
    expected_var = 10 ** pd.Series([fitted[x0] for x0 in x], mean.index, float)
    std_variance = (
        ((counts - mean) / expected_var**0.5).clip(upper=len(counts) ** 0.5) ** 2
    ).sum() / (len(counts) - 1)
    table = pd.DataFrame(
        {
            "mean_count": mean,
            "count_variance": variance,
            "expected_variance": expected_var,
            "std_variance": std_variance,
        }
    )
    table = table.loc[
        sorted(table.index, key=lambda gene: (-round(std_variance[gene], 6), gene))[
            :max_genes
        ]
    ]
    return table.assign(gene_rank=range(1, len(table) + 1)).reset_index()


def build_integration_gene_table(
    counts: pd.DataFrame, samples: pd.Series, max_genes: int = 2000
) -> pd.DataFrame:
    variable_genes = pd.concat(
        [
            build_variable_gene_table(sample_counts, max_genes)
            for _, sample_counts in counts.groupby(samples)
            if len(sample_counts) > 1
        ]
    )
    table = (
        variable_genes.groupby("gene")["gene_rank"]
        .agg(n_samples="size", median_rank="median")
        .reset_index()
    )
    table = table.sort_values(
        ["n_samples", "median_rank", "gene"], ascending=[False, True, True]
    ).head(max_genes)
    return table.assign(gene_rank=range(1, len(table) + 1))


def compare_groups(logn: pd.DataFrame, groups: pd.Series) -> pd.DataFrame:
    """Compute one-vs-rest fold changes and Wilcoxon rank-sum p-values for each group and gene."""
    logn, n = logn.loc[groups.index], len(groups)
    ranks = logn.rank()
    results = []
    for name, members in groups.groupby(groups).groups.items():
        in_group = logn.loc[members]
        out_group = logn.drop(members)
        if min(len(in_group), len(out_group)) >= 3:
            rank_sum_deviation = (
                (ranks.loc[members].sum() - len(in_group) * (n + 1) / 2).abs() - 0.5
            ).clip(lower=0)
            z = (
                rank_sum_deviation
                / np.sqrt(len(in_group) * len(out_group) / n * ranks.var())
            ).fillna(0)
            columns = {
                "cell_type": name,
                "pct_1": (in_group > 0).mean(),
                "pct_2": (out_group > 0).mean(),
                "avg_log2fc": np.log2(1 + np.expm1(in_group).mean())
                - np.log2(1 + np.expm1(out_group).mean()),
                "p_val": (z / math.sqrt(2)).map(math.erfc),
            }
            results.append(pd.DataFrame(columns).reset_index())
    return pd.concat(results, ignore_index=True)


def build_marker_table(logn: pd.DataFrame, groups: pd.Series) -> pd.DataFrame:
    table = compare_groups(logn, groups)
    table = table[
        (table[["pct_1", "pct_2"]].max(axis=1) >= 0.25)
        & (table["avg_log2fc"] >= 0.25)
        & (table["p_val"] < 0.01)
    ]
    return table.assign(p_val_adj=(table["p_val"] * logn.shape[1]).clip(upper=1))


def get_delivered_files(tables: InputTables) -> dict[tuple, list[str]]:
    """Return the trimmed, non-empty lines of each file, keyed by (path, delivery time)."""
    files = defaultdict(dict)
    for row in tables.rows("sample_files"):
        files[row["file_path"], row["delivered_at"]][row["line_no"]] = row[
            "line_text"
        ].strip(" \t\r")
    return {
        key: [text for _, text in sorted(lines.items()) if text]
        for key, lines in sorted(files.items())
    }


def get_latest_files(tables: InputTables) -> dict[str, list[str]]:
    return {path: lines for (path, _), lines in get_delivered_files(tables).items()}


def read_csv_output(folder, **options) -> pd.DataFrame:
    """Read and concatenate all part files of a CSV output in path order."""
    return pd.concat(
        [pd.read_csv(part, **options) for part in sorted(folder.rglob("part-*"))],
        ignore_index=True,
    )
