"""Exact hard-negative mining with the threshold algorithm (Fagin, Lotem and Naor, 2003).

Candidates are indexed in one sorted list per dimension. For each anchor, a list is scanned in descending order if the
anchor's component is positive and in ascending order if it is negative, and every candidate read is scored exactly.
The threshold, the anchor's inner product with the values at the current scan depth, is an upper bound on the score of
any unseen candidate. The scan stops once the threshold is strictly below the k-th score in each of the anchor's score
windows, so ties are also resolved exactly.

Candidates are hash-partitioned by id into shards of bounded size, so frequent labels and duplicate vectors do not
cause skew. Blocks of anchors are searched against the shards in waves of increasing size. Each wave uses the k-th
scores from previous waves as lower bounds, so it stops earlier and emits only candidates that can improve the top k.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from cellweave.functions.storage import ensure_checkpoint_dir
from cellweave.llm.integer_vectors import (
    exact_matmul,
    quantize_vectors,
    is_finite_vector,
)

SHARD_VECTORS = 16_384
BLOCK_ANCHORS = 16_384
WAVE_GROWTH = 16
# Number of hash buckets (lanes) for labels. This bounds the size of the broadcast table of lane sizes.
LANES = 1024

# Batch sizes: the number of anchors scanned together, and the number of candidates fetched at a time.
READING_ANCHORS = 256
FETCH_BATCH_ROWS = 1024
MAX_SCORE = 2**62

TILE_KEYS = ["dimensions", "lane", "shard", "block"]
WINDOW_KEYS = ["anchor_id", "window_no"]
MATCH_COLUMNS = [*WINDOW_KEYS, "vec_id", "score"]


class SearchConfig(NamedTuple):
    """Parameters for finding the top ``k`` rows per window, within either the anchor's label or all other labels."""

    k: int
    same_label: bool
    scale: int


class SortedLists:
    """One shard's integer vectors, with their row indices sorted by ascending value in each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(np.ascontiguousarray(vectors.T), axis=1)

    def read(self, anchors: np.ndarray, start: int, depth: int) -> np.ndarray:
        """Return a mask of the rows reached by sorted access from position ``start`` up to ``depth``.

        Each list is read in descending order for positive anchor components and in ascending order for negative ones.
        """
        is_accessed = np.zeros(len(self.vectors), dtype=bool)
        is_accessed[self.rows[:, ::-1][(anchors > 0).any(axis=0), start:depth]] = True
        is_accessed[self.rows[(anchors < 0).any(axis=0), start:depth]] = True
        # An all-zero anchor has no scan direction. All rows tie, so read them in index order.
        is_accessed[start:depth] |= not anchors.any(axis=1).all()
        return is_accessed

    def thresholds(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """Return each anchor's score upper bound for rows that are not in the first ``depth`` entries of any list."""
        dimension = np.arange(len(self.rows))
        frontier = np.concatenate(
            [
                self.vectors[self.rows[:, position], dimension]
                for position in (~depth, depth)
            ]
        )
        by_sign = np.hstack([np.maximum(anchors, 0), np.minimum(anchors, 0)])
        is_in_range = np.abs(by_sign.astype(np.float64)) @ np.abs(frontier) < MAX_SCORE
        return np.where(
            is_in_range, exact_matmul(by_sign, frontier[None])[:, 0], MAX_SCORE
        )


class WindowTopK:
    """The running top ``k`` rows per anchor and score window, ordered by descending score, then by row index.

    ``floors`` holds each window's minimum qualifying score: initially its lower bound, then its k-th score once full.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self.floors = np.where(lows <= highs, lows, MAX_SCORE + 1)
        self.highs = highs
        self.k = k
        self.window, self.row, self.score = np.empty((3, 0), dtype=np.int64)

    def offer(
        self,
        anchor_idx: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        """Update the top k with the eligible ``scores`` between the anchors at ``anchor_idx`` and ``rows``."""
        floors = self.floors[anchor_idx]
        highs = self.highs[anchor_idx]
        anchor, column = np.nonzero(
            is_eligible & (scores >= floors.min(axis=1, keepdims=True))
        )
        score = scores[anchor, column]
        pair, window_no = np.nonzero(
            (floors[anchor] <= score[:, None]) & (score[:, None] <= highs[anchor])
        )

        window = np.append(
            self.window, anchor_idx[anchor[pair]] * floors.shape[1] + window_no
        )
        row = np.append(self.row, rows[column[pair]])
        score = np.append(self.score, score[pair])
        order = np.lexsort((row, -score, window))
        rank = np.arange(len(order)) - np.searchsorted(window[order], window[order])
        top_k_idx = order[rank < self.k]
        kth_idx = order[rank == self.k - 1]
        self.window, self.row, self.score = (
            window[top_k_idx],
            row[top_k_idx],
            score[top_k_idx],
        )
        self.floors.flat[window[kth_idx]] = score[kth_idx]


def threshold_scan(
    sorted_lists: SortedLists, anchors: np.ndarray, top_k: WindowTopK
) -> Iterator[tuple]:
    """Yield (anchor indices, rows, scores) until no unseen row can qualify for any window of ``top_k``.

    The scan depth doubles on each iteration. Each row is fetched once and scored against all active anchors.
    """
    active_idx = np.arange(len(anchors))
    is_unseen = np.ones(len(sorted_lists.vectors), dtype=bool)
    depth = 0
    while len(active_idx) and is_unseen.any():
        active_idx = active_idx[
            sorted_lists.thresholds(anchors[active_idx], depth)
            >= top_k.floors[active_idx].min(axis=1)
        ]
        start, depth = depth, 2 * depth + 1
        new_rows = np.flatnonzero(
            sorted_lists.read(anchors[active_idx], start, depth) & is_unseen
        )
        is_unseen[new_rows] = False
        for offset in range(0, len(new_rows), FETCH_BATCH_ROWS):
            rows = new_rows[offset : offset + FETCH_BATCH_ROWS]
            yield active_idx, rows, exact_matmul(
                anchors[active_idx], sorted_lists.vectors[rows]
            )


def _search_tile(shard: pa.Table, block: pa.Table, config: SearchConfig) -> pa.Table:
    """Return the top k rows of one shard for each score window in a block of anchors."""
    k, same_label, scale = config
    matches = [pa.schema(dict.fromkeys(MATCH_COLUMNS, pa.int64())).empty_table()]
    if not len(shard) or not len(block):
        return matches[0]
    shard, dimensions = shard.sort_by("vec_id"), shard["dimensions"][0].as_py()
    vectors = quantize_vectors(shard["embedding"].combine_chunks(), dimensions, scale)
    anchors = quantize_vectors(block["embedding"].combine_chunks(), dimensions, scale)
    if (
        np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(anchors, axis=1).max()
        >= MAX_SCORE
    ):
        raise OverflowError("Scores may exceed 2^62; choose a smaller scale.")
    ids = shard["vec_id"].to_numpy()
    anchor_ids = block["anchor_id"].to_numpy()
    unique_labels = shard["label"].unique()
    labels, anchor_labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (shard, block)
    )

    # Pad with empty windows so that every anchor has the same number of windows.
    windows = block["windows"].combine_chunks()
    window_no, low, high = (field.to_numpy() for field in windows.flatten().flatten())
    parent_idx = pc.list_parent_indices(windows).to_numpy()
    lows = np.ones((len(block), window_no.max() + 1), dtype=np.int64)
    highs = np.zeros_like(lows)
    lows[parent_idx, window_no], highs[parent_idx, window_no] = low, high

    sorted_lists = SortedLists(vectors)
    for offset in range(0, len(block), READING_ANCHORS):
        batch = slice(offset, offset + READING_ANCHORS)
        top_k = WindowTopK(lows[batch], highs[batch], k)
        for active_idx, rows, scores in threshold_scan(
            sorted_lists, anchors[batch], top_k
        ):
            block_rows = offset + active_idx[:, None]
            is_eligible = (
                (anchor_labels[block_rows] == labels[rows]) == same_label
            ) & (anchor_ids[block_rows] != ids[rows])
            top_k.offer(active_idx, rows, scores, is_eligible)
        anchor_idx, window_idx = np.divmod(top_k.window, lows.shape[1])
        matches.append(
            pa.table(
                [
                    anchor_ids[offset + anchor_idx],
                    window_idx,
                    ids[top_k.row],
                    top_k.score,
                ],
                names=MATCH_COLUMNS,
            )
        )
    return pa.concat_tables(matches)


def _search_wave(
    candidates: DataFrame,
    anchors: DataFrame,
    wave: range,
    n_tiles: int,
    config: SearchConfig,
) -> DataFrame:
    """Search each block of ``anchors`` against the shards in its lane whose index is in ``wave``."""
    last_shard = least("n_shards", lit(wave.stop)) - 1
    shards = (
        candidates.filter(col("shard").between(wave.start, last_shard))
        .withColumn("block", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(*TILE_KEYS, "vec_id", "label", "embedding")
    )
    blocks = (
        anchors.filter(col("n_shards") > wave.start)
        .withColumn("shard", explode(sequence(lit(wave.start), last_shard)))
        .select(*TILE_KEYS, "anchor_id", "label", "embedding", "windows")
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly instead of relying on AQE.
    n_partitions = min(2 * n_tiles + 1, 2**20)
    shards, blocks = (
        df.repartition(n_partitions, *TILE_KEYS).groupBy(*TILE_KEYS)
        for df in (shards, blocks)
    )
    schema = ", ".join(f"{name} long" for name in MATCH_COLUMNS)
    return shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_tile(shard, block, config), schema
    )


def _find_top_k_per_window(
    candidates: DataFrame, anchors: DataFrame, windows: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the top k candidates and their ``rank`` for each of ``windows`` (anchor_id, window_no, low, high).

    Each anchor is compared only with the shards in its lane (hash bucket). In a same-label search, that lane
    contains mostly rows with the anchor's label.
    """
    lane = pmod(
        xxhash64("dimensions", *(["label"] if config.same_label else [])), lit(LANES)
    )
    lane_sizes = (
        candidates.groupBy(lane.alias("lane"))
        .agg(
            ceil(count("*") / SHARD_VECTORS).alias("n_shards"),
            ceil(count_if("is_anchor") / BLOCK_ANCHORS).alias("n_blocks"),
        )
        .filter(col("n_blocks") > 0)
        .toArrow()
    )
    n_shards = lane_sizes["n_shards"].to_numpy()
    n_blocks = lane_sizes["n_blocks"].to_numpy()
    lanes = broadcast(candidates.sparkSession.createDataFrame(lane_sizes))
    candidate_shards = candidates.withColumn("lane", lane).join(lanes, "lane")
    candidate_shards = candidate_shards.withColumn(
        "shard", pmod(xxhash64("vec_id"), col("n_shards"))
    )
    anchor_blocks = anchors.withColumn("lane", lane).join(lanes, "lane")
    anchor_blocks = anchor_blocks.withColumn(
        "block", pmod(xxhash64("anchor_id"), col("n_blocks"))
    )

    rank = row_number().over(
        Window.partitionBy(*WINDOW_KEYS).orderBy(desc("score"), "vec_id")
    )
    wave = range(WAVE_GROWTH)
    narrowed_windows = windows
    top_k = None
    while True:
        anchor_windows = narrowed_windows.groupBy("anchor_id").agg(
            collect_list(struct("window_no", "low", "high"))
        )
        anchor_windows = anchor_windows.toDF("anchor_id", "windows").hint("merge")
        n_tiles = int((n_shards.clip(wave.start, wave.stop) - wave.start) @ n_blocks)
        matches = _search_wave(
            candidate_shards,
            anchor_blocks.join(anchor_windows, "anchor_id"),
            wave,
            n_tiles,
            config,
        )
        matches = matches if top_k is None else matches.unionByName(top_k.drop("rank"))
        top_k = (
            matches.withColumn("rank", rank)
            .filter(col("rank") <= config.k)
            .checkpoint()
        )
        if wave.stop >= n_shards.max(initial=0):
            return top_k
        wave = range(wave.stop, wave.stop * WAVE_GROWTH)
        kth_scores = (
            top_k.filter(col("rank") == config.k)
            .select(*WINDOW_KEYS, "score")
            .hint("merge")
        )
        narrowed_windows = windows.join(kth_scores, WINDOW_KEYS, "left").withColumn(
            "low", greatest("low", "score")
        )


def _percent_floor(score: Column, percent: int) -> Column:
    """Compute floor(percent * score / 100) exactly, avoiding an intermediate product that could overflow."""
    remainder = pmod(score, lit(100))
    return call_function("div", score - remainder, lit(100)) * percent + floor(
        remainder * percent / 100
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    min_percent: int = 50,
    max_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Mine training triplets from ``vectors`` (vec_id, embedding, label) for the rows where ``is_anchor`` is true.

    Each component x is quantized to floor(scale * x), and a row's score is its integer inner product with the anchor.
    An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive is paired with the
    top ``n_negatives`` rows with a different label that score between ``min_percent`` and ``max_percent`` of its score,
    inclusive: similar enough to be useful for training, but not so similar that they are probably mislabelled. Ties
    are broken by smaller id. Returns anchor_id, positive_id, rank (1-based), negative_id, positive_score and
    negative_score.

    If fewer rows qualify than requested, all are used. A positive with no negatives, such as one that scores below 0,
    produces no rows. Rows with a null id, label or vector, or with any non-finite component, are dropped. Only vectors
    of the same length are compared, and empty vectors score 0. Rows are deduplicated by id, keeping the greatest
    (label, vector). Other columns are used only to evaluate ``is_anchor``. Empty input gives empty output.
    """
    if (
        min(n_positives, n_negatives, scale) < 1
        or not 0 <= min_percent < max_percent <= 100
    ):
        raise ValueError(
            "Counts and scale must be positive, and 0 <= min_percent < max_percent <= 100."
        )
    ensure_checkpoint_dir(vectors.sparkSession)
    candidates = (
        vectors.filter(
            isnotnull("vec_id") & isnotnull("label") & is_finite_vector("embedding")
        )
        .select(
            col("vec_id").cast("long"),
            struct("label", "embedding", is_anchor.alias("is_anchor")).alias("row"),
        )
        .groupBy("vec_id")
        .agg(F.max("row").alias("row"))
        .select("vec_id", "row.*")
        .withColumns(
            {"label": col("label").cast("string"), "dimensions": size("embedding")}
        )
        .checkpoint()
    )
    anchors = (
        candidates.filter(col("is_anchor"))
        .toDF("anchor_id", *candidates.columns[1:])
        .checkpoint()
    )

    full_score_range = {
        "window_no": lit(0).cast("long"),
        "low": lit(-MAX_SCORE),
        "high": lit(MAX_SCORE),
    }
    unbounded_windows = anchors.select("anchor_id").withColumns(full_score_range)
    positives = _find_top_k_per_window(
        candidates,
        anchors,
        unbounded_windows,
        SearchConfig(n_positives, same_label=True, scale=scale),
    )
    windows = positives.select(
        "anchor_id",
        (col("rank") - 1).cast("long").alias("window_no"),
        (-_percent_floor(-col("score"), min_percent)).alias("low"),
        _percent_floor(col("score"), max_percent).alias("high"),
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
    ).filter(col("low") <= col("high"))
    negatives = _find_top_k_per_window(
        candidates,
        anchors,
        windows,
        SearchConfig(n_negatives, same_label=False, scale=scale),
    )
    return negatives.join(windows.hint("merge"), WINDOW_KEYS).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )
