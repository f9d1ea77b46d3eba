"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Each document is modeled as a distribution over its five-word shingles, where a shingle occurring ``c`` times has
weight ``1 + ln c``. Two documents are linked if their probability Jaccard similarity meets the threshold; without
repeated shingles, this equals the standard Jaccard similarity. A class is a connected component of the link graph.

1. Compute signatures during the scan and deduplicate identical texts, keeping the smallest document id.
2. Bucket documents whose signatures match in a band. In hot buckets, which are caused by boilerplate, prune
   documents that have too much unique text to match any other.
3. Assign each remaining document to one size-bounded block, along with others from its largest bucket. A task
   verifies a block using the full texts and returns only the links that merge classes, never all pairs.
4. A bucket is unresolved if its members still span multiple blocks and classes. Verify its blocks against each
   other, skipping pairs in which both contain only its largest class. This avoids capping bucket sizes without
   comparing a large group of near-duplicates against itself.

Links that merged classes are retained with their similarity. They span every class, so each dropped document can
be traced to the text it matched.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    md5,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from cellweave.functions.counts import broadcast_if_small
from cellweave.functions.storage import ensure_checkpoint_dir
from cellweave.llm.hot_groups import with_group_totals
from cellweave.llm.words import (
    GOLDEN_RATIO,
    mix64,
    concat_ranges,
    split_words,
    iter_text_batches,
)

# Target text size per block. Each document adds DOCUMENT_BYTES of overhead, which bounds the documents per block.
BLOCK_BYTES = 2_500_000
DOCUMENT_BYTES = 2_500
CROWDED_BUCKET = 64
FULLEST_BUCKETS = 10_000
MAX_BROADCAST_IDS = 2_000_000

_SHINGLE_BITS = np.uint64(52)
_ROUNDING_TOLERANCE = 1e-9
_LINKS_SCHEMA = "links array<struct<partner_id: long, similarity: double>>"
_LINKS_TYPE = pa.list_(
    pa.struct({"partner_id": pa.int64(), "similarity": pa.float64()})
)


class NearDuplicates(NamedTuple):
    """Near-duplicate ``classes`` (``doc_id``, ``class_id``, ``n_rows``) and the ``links`` connecting their members.

    Each link has a ``doc_id``, a smaller ``partner_id`` and their exact ``similarity``.
    """

    classes: DataFrame
    links: DataFrame


def compute_weighted_shingles(
    texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and weight of each text's distinct shingles in a batch. Weights sum to 1 per text."""
    words = split_words(texts)
    lengths = np.diff(words.first)
    # Zero-pad each text so that one shorter than the shingle width yields a single shingle of all its words.
    starts = words.first[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + width * len(texts), dtype=np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded[shift : shift - width]

    counts = np.where(lengths >= width, lengths - width + 1, lengths > 0)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    hashes = mix64(rolling_hashes[concat_ranges(starts, counts)]) >> (
        64 - _SHINGLE_BITS
    )
    keys, occurrences = np.unique(rows << _SHINGLE_BITS | hashes, return_counts=True)
    rows = (keys >> _SHINGLE_BITS).view(np.int64)
    weights = 1 + np.log(occurrences)
    return (
        rows,
        keys & ((1 << _SHINGLE_BITS) - 1),
        weights / np.bincount(rows, weights)[rows],
    )


def probminhash(
    rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_rows: int, size: int
) -> np.ndarray:
    """Compute a signature per row. Two rows match in a register at a rate equal to their probability Jaccard index.

    Each shingle generates a Poisson process seeded by its hash, with its weight as the rate. Each arrival maps to
    a random register, which stores the earliest shingle. A process stops once its time exceeds the largest arrival
    time in its row's registers. All processes advance together, doubling the arrivals drawn on each iteration.
    """
    # Pack the arrival time into the high bits and the shingle into the low bits, so one minimum updates both.
    registers = np.full(
        (n_rows, size), int(np.float32(np.inf).view(np.uint32)) << 32, dtype=np.uint64
    )
    elapsed, n_drawn = np.zeros(len(rows)), 0
    while len(rows):
        bits = mix64(
            shingles
            + GOLDEN_RATIO
            * np.arange(n_drawn + 1, 2 * n_drawn + 2, dtype=np.uint64)[:, None]
        )
        wait_times = -np.log(((bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
        arrivals = elapsed + np.cumsum(wait_times, axis=0) / weights
        slots = ((bits & 0xFFFFFFFF) * size >> 32).view(np.int64) + rows * size
        entries = (
            arrivals.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | shingles & 0xFFFFFFFF
        )
        np.minimum.at(registers.ravel(), slots.ravel(), entries.ravel())

        max_arrivals = (registers.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
        active = np.flatnonzero(arrivals[-1] < max_arrivals[rows])
        rows = rows[active]
        shingles = shingles[active]
        weights = weights[active]
        elapsed = arrivals[-1, active]
        n_drawn = 2 * n_drawn + 1
    return registers & 0xFFFFFFFF


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the probability Jaccard similarity of two distributions from their weights on shared shingles.

    This is the sum over shared shingles ``i`` of ``1 / sum(max(left[j] / left[i], right[j] / right[i]))``. After
    sorting by ``left / right``, the maximum is the right term for ``j < i`` and the left term otherwise.
    """
    sort_order = np.argsort(left / right)
    left, right = left[sort_order], right[sort_order]
    left_mass = 1 - (np.cumsum(left) - left)
    right_mass = 1 - right.sum() + (np.cumsum(right) - right)
    return float(np.sum(1 / (left_mass / left + right_mass / right)))


def _compute_shingles_in_batches(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, ...]:
    """Apply ``compute_weighted_shingles`` to each batch of texts and concatenate the results."""
    results = [
        (span.start, *compute_weighted_shingles(chunk, width))
        for span, chunk in iter_text_batches(texts)
    ]
    return tuple(
        map(
            np.concatenate,
            zip(*((start + rows, *rest) for start, rows, *rest in results)),
        )
    )


def _merge_similar(
    block: pa.Table, labels: np.ndarray, width: int, threshold: float
) -> tuple[np.ndarray, pa.Array]:
    """Merge the labels of texts that meet the similarity threshold, keeping the first label in row order.

    Returns the updated labels and, for each row, its links to earlier rows that caused a merge.
    """
    ids = block["doc_id"].to_pylist()
    links = [[] for _ in labels]
    rows, hashes, weights = _compute_shingles_in_batches(block["text"], width)
    shingles, unique_hashes = pd.factorize(hashes)
    is_shared = np.bincount(shingles)[shingles] > 1
    rows = rows[is_shared]
    shingles = shingles[is_shared]
    weights = weights[is_shared]
    row_offsets = np.searchsorted(rows, np.arange(len(labels) + 1))
    candidate_rows = np.flatnonzero(
        np.bincount(rows, weights, len(labels)) >= threshold - _ROUNDING_TOLERANCE
    )

    classes, unique_labels = pd.factorize(labels)
    row_weights = np.zeros(len(unique_hashes))
    for i, row in enumerate(candidate_rows):
        other_rows = candidate_rows[i + 1 :]
        other_rows = other_rows[classes[other_rows] != classes[row]]
        if not len(other_rows):
            continue
        row_slice = slice(row_offsets[row], row_offsets[row + 1])
        row_weights[shingles[row_slice]] = weights[row_slice]
        sizes = row_offsets[other_rows + 1] - row_offsets[other_rows]
        entries = concat_ranges(row_offsets[other_rows], sizes)
        starts = np.cumsum(sizes) - sizes
        left = row_weights[shingles[entries]]
        right = weights[entries] * (left > 0)
        row_weights[shingles[row_slice]] = 0

        # If a and b are each text's total weight on shared shingles, the similarity is at most 1 / (1/a + 1/b - 1).
        a = np.add.reduceat(left, starts)
        b = np.add.reduceat(right, starts)
        for j in np.flatnonzero(
            a * b > (threshold - _ROUNDING_TOLERANCE) * (a + b - a * b)
        ):
            low, high = sorted((classes[row], classes[other_rows[j]]))
            if low == high:
                continue
            shared_indices = starts[j] + np.flatnonzero(
                left[starts[j] : starts[j] + sizes[j]]
            )
            similarity = probability_jaccard(
                left[shared_indices], right[shared_indices]
            )
            if similarity >= threshold - _ROUNDING_TOLERANCE:
                classes[classes == high] = low
                links[other_rows[j]].append((ids[row], min(similarity, 1.0)))
    return unique_labels[classes], pa.array(links, _LINKS_TYPE)


def _compute_lsh_buckets(
    texts: DataFrame, width: int, bands: int, band_rows: int
) -> DataFrame:
    """Replace ``text`` with its ``size`` (including per-document overhead) and one LSH bucket per band."""

    @arrow_udf("array<long>")
    def compute_buckets(batch: pa.Array) -> pa.Array:
        buckets = np.empty((len(batch), bands), dtype=np.uint64)
        has_words = np.zeros(len(batch), dtype=bool)
        for span, chunk in iter_text_batches(batch):
            rows, shingles, weights = compute_weighted_shingles(chunk, width)
            signatures = probminhash(
                rows, shingles, weights, len(chunk), bands * band_rows
            )
            buckets[span] = np.arange(bands)
            for registers in np.split(signatures, band_rows, axis=1):
                buckets[span] = mix64(buckets[span] * GOLDEN_RATIO + registers)
            has_words[span.start + rows] = True
        offsets = np.append(0, bands * np.cumsum(has_words)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, buckets[has_words].ravel().view(np.int64)
        )

    size = octet_length("text").cast("long") + DOCUMENT_BYTES
    return texts.select(
        "doc_id",
        "fingerprint",
        size.alias("size"),
        compute_buckets("text").alias("buckets"),
    )


def _find_shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``size``, ``bucket`` and the ``members`` count for buckets with multiple documents."""
    entries = unique_docs.select("doc_id", "size", explode("buckets").alias("bucket"))
    counts = (
        entries.groupBy("bucket")
        .agg(count("*").alias("members"))
        .where(col("members") > 1)
        .checkpoint()
    )
    # Broadcast the largest buckets to avoid join skew: each remaining bucket has only a small share of the entries.
    largest_buckets = broadcast(
        counts.orderBy(desc("members"), "bucket").limit(FULLEST_BUCKETS)
    )
    remaining_entries = entries.join(largest_buckets, "bucket", "left_anti").join(
        broadcast_if_small(counts), "bucket"
    )
    return entries.join(largest_buckets, "bucket").unionByName(remaining_entries)


def _find_exclusive_shingles(
    shingles: np.ndarray, ids: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted distinct shingles with a document id and weight. Shingles in multiple documents get weight 0."""
    sort_order = np.argsort(shingles)
    shingles, first_indices, doc_counts = np.unique(
        shingles[sort_order], return_index=True, return_counts=True
    )
    return (
        shingles,
        ids[sort_order[first_indices]],
        weights[sort_order[first_indices]] * (doc_counts == 1),
    )


def _find_unmatchable_documents(
    texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the ids of documents with too much weight on exclusive shingles to match any other in ``texts``."""
    n_parts = (
        1 + (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span, chunk in iter_text_batches(batch["text"]):
                rows, shingles, weights = compute_weighted_shingles(chunk, width)
                columns = _find_exclusive_shingles(
                    shingles.view(np.int64),
                    batch["doc_id"][span].to_numpy()[rows],
                    weights,
                )
                part_ids, starts = np.unique(
                    columns[0] // (2 ** int(_SHINGLE_BITS) // n_parts + 1),
                    return_index=True,
                )
                offsets = np.append(starts, len(columns[0])).astype(np.int32)
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, column) for column in columns
                ]
                yield pa.record_batch(
                    [part_ids, *list_arrays], ["part", "shingles", "ids", "weights"]
                )

    def sum_exclusive_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            batch_columns = (
                batch[name].flatten().to_numpy()
                for name in ("shingles", "ids", "weights")
            )
            acc = _find_exclusive_shingles(*map(np.append, acc, batch_columns))
        doc_indices, ids = pd.factorize(acc[1])
        yield pa.record_batch(
            {"doc_id": ids, "weight": np.bincount(doc_indices, acc[2])}
        )

    return (
        texts.mapInArrow(
            partition_shingles,
            "part long, shingles array<long>, ids array<long>, weights array<double>",
        )
        .groupBy("part")
        .applyInArrow(sum_exclusive_weights, "doc_id long, weight double")
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("own_weight"))
        .where(col("own_weight") > 1 - threshold + _ROUNDING_TOLERANCE)
        .select("doc_id")
    )


def _link_within_blocks(
    members: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Partition documents into blocks by their largest bucket (``home``) and verify matches within each block.

    Returns ``doc_id``, ``size``, ``home``, ``block`` and ``links``, plus the smallest id (``label``) and total
    size (``class_bytes``) of each document's current class.
    """
    primary_buckets = members.groupBy("doc_id", "size").agg(
        F.max(struct("members", "bucket")).alias("home"),
        F.sum("members").alias("contacts"),
    )
    doc_stats = with_group_totals(
        primary_buckets,
        ["home"],
        "doc_id",
        home_bytes=(F.sum, "size"),
        center=(F.max, struct("contacts", "doc_id")),
    )
    # Replicate the document with the most LSH collisions to every block of its bucket, so its matches share its label.
    n_blocks = ceil(col("home_bytes") / BLOCK_BYTES)
    is_center = col("doc_id") == col("center.doc_id")
    salts = when(is_center, sequence(lit(0), n_blocks - 1)).otherwise(
        array(pmod(xxhash64("doc_id"), n_blocks))
    )
    salted = doc_stats.select(
        "doc_id",
        "size",
        "home.*",
        is_center.alias("is_center"),
        explode(salts).alias("part"),
    )

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_center", "descending"), ("doc_id", "ascending")])
        labels, links = _merge_similar(
            block, block["doc_id"].to_numpy(), width, threshold
        )
        return (
            block.drop_columns("text")
            .append_column("reached_from", pa.array(labels))
            .append_column("links", links)
        )

    linked = (
        salted.join(texts, "doc_id")
        .groupBy("bucket", "part")
        .applyInArrow(
            verify_block,
            f"{salted.schema.toNullable().toDDL()}, reached_from long, {_LINKS_SCHEMA}",
        )
        .where(~col("is_center") | (col("part") == 0))
        .withColumns(
            {"home": struct("members", "bucket"), "block": xxhash64("bucket", "part")}
        )
        .select("doc_id", "size", "home", "block", "reached_from", "links")
        .checkpoint()
    )
    aggregations = {"label": (F.min, "doc_id"), "class_bytes": (F.sum, "size")}
    return with_group_totals(linked, ["reached_from"], "doc_id", **aggregations).drop(
        "reached_from"
    )


def _find_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple blocks and classes.

    ``is_outsider`` flags members outside the bucket's largest class; ``fullest_home`` is its members' largest ``home``.
    """
    members_with_stats = with_group_totals(
        members.select("doc_id", "bucket").join(labels, "doc_id"),
        ["bucket"],
        "doc_id",
        first_label=(F.min, "label"),
        last_label=(F.max, "label"),
        first_block=(F.min, "block"),
        last_block=(F.max, "block"),
        largest=(F.max, struct("class_bytes", "label")),
        fullest_home=(F.max, "home"),
    )
    is_unresolved = (col("first_label") != col("last_label")) & (
        col("first_block") != col("last_block")
    )
    is_outside_largest_class = (col("label") != col("largest.label")).alias(
        "is_outsider"
    )
    return members_with_stats.where(is_unresolved).select(
        "bucket",
        "doc_id",
        "size",
        "label",
        "class_bytes",
        "fullest_home",
        is_outside_largest_class,
    )


def _link_across_blocks(
    unresolved_members: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Verify matches between the members of unresolved buckets.

    Returns the documents whose label (``high``) merged into a smaller one (``low``), with the ``links`` responsible.
    """
    # Reassign each document to one block, so two blocks are compared once regardless of how many buckets they share.
    # Group by the largest ``home`` of any document sharing a bucket, which packs documents scattered around a hot
    # bucket into few blocks. A class that fills a substantial part of a block is grouped separately.
    large_class_label = when(col("class_bytes") >= BLOCK_BYTES // 4, col("label"))
    blocking_keys = unresolved_members.groupBy(
        "doc_id", "size", "label", "class_bytes"
    ).agg(xxhash64(F.max("fullest_home"), large_class_label).alias("shelf"))
    salt = pmod(xxhash64("doc_id"), ceil(col("shelf_bytes") / BLOCK_BYTES))
    block_assignments = (
        with_group_totals(
            blocking_keys, ["shelf"], "doc_id", shelf_bytes=(F.sum, "size")
        )
        .select("doc_id", "label", xxhash64("shelf", salt).alias("block"))
        .checkpoint()
    )

    # Pair each block that has a member outside the bucket's largest class with every block of that bucket.
    bucket_blocks = (
        unresolved_members.select("doc_id", "bucket", "is_outsider")
        .join(block_assignments, "doc_id")
        .groupBy("bucket", "block")
        .agg(
            (F.min("label") != F.max("label")).alias("is_mixed"),
            bool_or("is_outsider").alias("has_outsider"),
        )
    )
    probe_blocks = bucket_blocks.where(col("has_outsider")).select(
        "bucket", col("block").alias("outsider")
    )
    block_pairs = (
        bucket_blocks.join(probe_blocks, "bucket")
        .where(col("is_mixed") | (col("block") != col("outsider")))
        .select(array_distinct(sort_array(array("block", "outsider"))).alias("blocks"))
        .distinct()
        .select(xxhash64("blocks").alias("tile"), explode("blocks").alias("block"))
    )

    def verify_block_pair(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by(
            [("label", "ascending"), ("doc_id", "ascending")]
        )
        old_labels = block_pair["label"].to_numpy()
        new_labels, links = _merge_similar(block_pair, old_labels, width, threshold)
        result = pa.table(
            {
                "doc_id": block_pair["doc_id"],
                "high": old_labels,
                "low": new_labels,
                "links": links,
            }
        )
        # No links are lost: each is stored on its later row, which has the larger label and is always relabeled.
        return result.filter(new_labels != old_labels)

    return (
        block_assignments.join(texts, "doc_id")
        .join(block_pairs, "block")
        .select("tile", "doc_id", "label", "text")
        .groupBy("tile")
        .applyInArrow(
            verify_block_pair, f"doc_id long, high long, low long, {_LINKS_SCHEMA}"
        )
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Rewrite links (``high`` > ``low``) until each ``high`` links only to the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which halve long paths.
    """
    while True:
        links = links.checkpoint()
        adjacency = links.select(
            col("high").alias("node"), col("low").alias("neighbor")
        ).union(links.select("low", "high"))
        is_inner = (count("*") > 1) & (F.min("neighbor") < col("node"))
        if (
            not adjacency.groupBy("node")
            .agg(is_inner.alias("is_inner"))
            .where(col("is_inner"))
            .count()
        ):
            return links
        # Large-star: connect each node's larger neighbors to the minimum of the node and its neighbors.
        links = (
            with_group_totals(
                adjacency, ["node"], "neighbor", least=(F.min, "neighbor")
            )
            .where(col("neighbor") > col("node"))
            .select(col("neighbor").alias("high"), least("node", "least").alias("low"))
        )
        # Small-star: connect each node and its smaller neighbors to the minimum among them.
        source_node = when(col("low") == col("least"), col("high")).otherwise(
            col("low")
        )
        links = (
            with_group_totals(links, ["high"], "low", least=(F.min, "low"))
            .select(source_node.alias("high"), col("least").alias("low"))
            .distinct()
        )


def link_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    band_rows: int = 6,
) -> NearDuplicates:
    """Cluster documents by ``text`` similarity, assigning each ``doc_id`` its class's smallest id as ``class_id``.

    The classes are the connected components of the returned links. An exact duplicate links to the smallest id
    with the same text. Links between documents that are already connected may be omitted.

    With the default bands, the LSH false negative rate is five per million at a similarity of exactly 0.8, and six
    per billion at 0.85. Lower thresholds require fewer rows per band. Pairs below the threshold are never linked.

    Texts are compared in full. A text shorter than the shingle width forms a single shingle, and a text with no
    words matches only its exact duplicates; null text is treated as empty. Rows with a null id are excluded. A
    duplicate id yields one row, with its input row count in ``n_rows``, and is represented by the text with the
    greatest MD5. Other columns are ignored, and empty input produces no rows.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_rows) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and shingles and bands must not be empty."
        )
    ensure_checkpoint_dir(documents.sparkSession)
    texts = (
        documents.where(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"))
        .withColumn("fingerprint", unhex(md5("text")))
    )
    sketches = (
        _compute_lsh_buckets(texts, shingle_words, bands, band_rows)
        .groupBy("doc_id")
        .agg(
            F.max(struct("fingerprint", "size", "buckets")).alias("sketch"),
            count("*").alias("n_rows"),
        )
        .select("doc_id", "n_rows", "sketch.*")
        .checkpoint()
    )
    exact_groups = with_group_totals(
        sketches, ["fingerprint"], "doc_id", original=(F.min, "doc_id")
    ).checkpoint()
    unique_docs = exact_groups.where(col("doc_id") == col("original"))
    members = (
        _find_shared_buckets(unique_docs)
        .withColumn("is_crowded", col("members") > CROWDED_BUCKET)
        .checkpoint()
    )

    # Reload text only for documents that share a bucket.
    candidate_ids = (
        members.groupBy("doc_id")
        .agg(F.max("is_crowded").alias("is_crowded"))
        .checkpoint()
    )
    candidates = (
        texts.drop("fingerprint")
        .join(broadcast_if_small(candidate_ids, MAX_BROADCAST_IDS), "doc_id")
        .groupBy("doc_id", "is_crowded")
        .agg(max_by("text", md5("text")).alias("text"))
        .checkpoint()
    )
    candidate_texts = candidates.select("doc_id", "text")
    unmatchable = _find_unmatchable_documents(
        candidates.where(col("is_crowded")), shingle_words, threshold
    )
    members = members.join(
        unmatchable.withColumn("is_crowded", lit(True)),
        ["doc_id", "is_crowded"],
        "left_anti",
    )
    members = members.drop("is_crowded").checkpoint()

    labels = _link_within_blocks(
        members, candidate_texts, shingle_words, threshold
    ).checkpoint()
    unresolved_members = _find_unresolved_buckets(members, labels).checkpoint()
    label_merges = _link_across_blocks(
        unresolved_members, candidate_texts, shingle_words, threshold
    ).checkpoint()
    components = connected_components(label_merges.select("high", "low").distinct())

    # Join each merged label's component id to its representative document, then propagate it to all documents with
    # that label. Propagate each canonical document's class to its exact duplicates in the same way.
    relabeled = labels.select("doc_id", "label").join(
        components.withColumnRenamed("high", "doc_id"), "doc_id", "left"
    )
    final_labels = with_group_totals(
        relabeled, ["label"], "doc_id", merged_into=(F.min, "low")
    ).select("doc_id", coalesce("merged_into", "label").alias("linked_to"))
    all_docs = exact_groups.select("doc_id", "n_rows", "original").join(
        final_labels.checkpoint(), "doc_id", "left"
    )
    classes = with_group_totals(
        all_docs,
        ["original"],
        "doc_id",
        class_id=(F.min, coalesce("linked_to", "doc_id")),
    )

    verified_links = labels.select("doc_id", inline("links")).union(
        label_merges.select("doc_id", inline("links"))
    )
    near_links = verified_links.groupBy(
        greatest("doc_id", "partner_id").alias("doc_id"),
        least("doc_id", "partner_id").alias("partner_id"),
    ).agg(F.max("similarity").alias("similarity"))
    exact_links = exact_groups.where(col("doc_id") != col("original")).select(
        "doc_id", "original", lit(1.0)
    )
    return NearDuplicates(
        classes.select("doc_id", "class_id", "n_rows"), near_links.union(exact_links)
    )


def find_near_duplicates(documents: DataFrame, **settings: float) -> DataFrame:
    """Return only the near-duplicate classes. See ``link_near_duplicates`` for ``settings`` and edge cases."""
    return link_near_duplicates(documents, **settings).classes


def with_partners(duplicates: NearDuplicates) -> DataFrame:
    """Return the classes with the ``partner_id`` and ``similarity`` of each document's highest-similarity link.

    Ties are broken by the smallest partner id. Both columns are null for singleton classes.
    """
    reversed_link = struct(
        col("partner_id").alias("doc_id"), col("doc_id").alias("partner_id")
    )
    best_matches = (
        duplicates.links.select(
            inline(array(struct("doc_id", "partner_id"), reversed_link)), "similarity"
        )
        .groupBy("doc_id")
        .agg(
            F.min(struct(-col("similarity"), "partner_id", "similarity")).alias("link")
        )
        .select("doc_id", "link.partner_id", "link.similarity")
    )
    return duplicates.classes.join(best_matches, "doc_id", "left")


def drop_near_duplicates(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Deduplicate ``documents``, keeping the row with the smallest id in each class from ``find_near_duplicates``.

    Preserves all columns and rows with a null id. For a duplicate id, keeps one row with its representative text.
    """
    is_canonical = col("doc_id") == col("class_id")
    affected = classes.where(~is_canonical | (col("n_rows") > 1)).checkpoint()
    unaffected = documents.join(
        broadcast_if_small(affected.select("doc_id"), MAX_BROADCAST_IDS),
        "doc_id",
        "left_anti",
    )
    sort_key = struct(md5(coalesce("row.text", lit(""))), md5(to_json("row")))
    deduplicated = (
        documents.select("doc_id", struct("*").alias("row"))
        .join(
            broadcast_if_small(
                affected.where(is_canonical).select("doc_id"), MAX_BROADCAST_IDS
            ),
            "doc_id",
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(unaffected)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its group of exact and near-duplicates.

    Documents with duplicates also include a verified match (``partner_id``) and its ``similarity``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_partners(link_near_duplicates(documents)).drop("n_rows")
