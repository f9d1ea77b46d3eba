"""Find and remove benchmark passages in training documents with a generalized suffix automaton.

The automaton accepts every word n-gram of every benchmark item. Streaming a document through it gives, at each word,
the length of the longest match ending at that word. A *window* is ``window_words`` consecutive words of an item, or
the whole item if it is shorter. A document word is a *hit* if any matching window covers it.

For a small benchmark, a single automaton is broadcast. A large benchmark is split into shards, whose automata are
built on the executors. A size-capped Bloom filter then selects candidate runs of words that may contain a window, and
each distinct run is shuffled only to the shards that share a window with it. Both strategies give the same result,
and the corpus is never materialized.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from cellweave.functions.counts import broadcast_if_small
from cellweave.functions.storage import materialize
from cellweave.llm.words import (
    GOLDEN_RATIO,
    TokenizedTexts,
    mix64,
    concat_ranges,
    split_words,
    iter_text_batches,
)

# Bytes of benchmark text per automaton. An automaton uses about 100 times as much memory as its text.
AUTOMATON_BYTES = 2 << 20
# Maximum number of 64-bit Bloom filter slots (32 MB). Overfilling the filter only raises its false positive rate.
MAX_FILTER_SLOTS = 2**22
STRETCH_BYTES_PER_TASK = 32 << 20
# The ellipsis is tokenized as a word, so the words on either side of a removed span cannot form a new match.
REMOVAL_MARKER = "[…]"

_ABSENT = 255
_SCAN_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "cut_text": pa.string(),
    }
)
_HITS_SCHEMA = "spans array<struct<start long, end long>>, longest_match long, item_ids array<string>"


class SuffixAutomaton(NamedTuple):
    """A word-level suffix automaton, annotated with the windows that end in each state. State 0 is the start state."""

    edges: list[dict[bytes, int]]
    link: list[int]
    longest: list[int]
    # Maps state -> window length -> ids of the items that contain that window.
    windows: dict[int, dict[int, set[str]]]
    # For each state, the nearest state with windows on its suffix link path (including itself), or 0 if none.
    next_window: list[int]
    # Maps a bigram's hash slot to the length of the shortest window containing that bigram.
    pair_table: np.ndarray
    one_word_windows: np.ndarray


def _build_suffix_states(
    items: list[list[bytes]],
) -> tuple[list[dict[bytes, int]], list[int], list[int]]:
    """Build the transitions, suffix links and maximum state lengths of the suffix automaton for tokenized items."""
    edges, link, longest = [{}], [-1], [0]

    def get_or_clone_state(state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = edges[state][word]
        if longest[target] == longest[state] + 1:
            return target
        clone = len(edges)
        edges.append(dict(edges[target]))
        link.append(link[target])
        longest.append(longest[state] + 1)
        link[target] = clone
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = link[state]
        return clone

    for item in items:
        last = 0
        for word in item:
            if word in edges[last]:
                last = get_or_clone_state(last, word)
                continue
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            longest.append(longest[state] + 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_state(state, word)
    return edges, link, longest


def _bigram_slots(words: TokenizedTexts, table_size: int) -> np.ndarray:
    """Return the hash table slot of each bigram. ``table_size`` must be a power of two."""
    return (
        (words.hashes[:-1] * GOLDEN_RATIO + words.hashes[1:]) >> np.uint64(32)
    ).view(np.int64) & (table_size - 1)


def build_automaton(
    item_ids: list[str | None], texts: list[bytes], window_words: int
) -> SuffixAutomaton:
    """Build the suffix automaton for the given benchmark items and record the state in which each window ends."""
    words = split_words(texts)
    items = [
        words.folded[start:end].split()
        for start, end in zip(words.text_start, words.text_start[1:])
    ]
    edges, link, longest = _build_suffix_states(items)

    windows = {}
    pair_table = np.full(16 << len(words.hashes).bit_length(), _ABSENT, dtype=np.uint8)
    slots = _bigram_slots(words, len(pair_table))
    for item_id, item, offset in zip(item_ids, items, words.first):
        length, state = min(window_words, len(item)), 0
        for position, word in enumerate(item, start=1):
            state = edges[state][word]
            while longest[link[state]] >= length:
                state = link[state]
            if position >= length:
                windows.setdefault(state, {}).setdefault(length, set()).update(
                    {item_id} - {None}
                )
        if item:
            np.minimum.at(
                pair_table,
                slots[offset : offset + len(item) - 1],
                min(length, _ABSENT - 1),
            )

    next_window = [0] * len(edges)
    for state in sorted(range(1, len(edges)), key=longest.__getitem__):
        next_window[state] = state if state in windows else next_window[link[state]]
    word_counts = np.diff(words.first)
    one_word_windows = words.hashes[
        np.repeat(np.minimum(word_counts, window_words) == 1, word_counts)
    ]
    return SuffixAutomaton(
        edges, link, longest, windows, next_window, pair_table, one_word_windows
    )


def _iter_candidate_runs(
    words: TokenizedTexts, automaton: SuffixAutomaton
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) word offsets of the runs that may contain a window.

    A match cannot cross a text boundary or a bigram that occurs in no item, so the words are split at those points.
    Runs shorter than every window containing one of their bigrams cannot match and are skipped, which prunes most
    of a typical text.
    """
    if not len(words.hashes):
        return
    min_lengths = np.full(len(words.hashes) + 1, _ABSENT, dtype=np.uint8)
    min_lengths[1:-1] = automaton.pair_table[
        _bigram_slots(words, len(automaton.pair_table))
    ]
    min_lengths[words.first] = _ABSENT
    boundaries = np.flatnonzero(min_lengths == _ABSENT)
    start = boundaries[:-1]
    length = np.diff(boundaries)

    min_lengths[:-1][np.isin(words.hashes, automaton.one_word_windows)] = 1
    start = start[length >= min_lengths.min()]
    length = length[length >= min_lengths.min()]
    required_length = np.minimum.reduceat(
        min_lengths[concat_ranges(start, length)], np.cumsum(length) - length
    )
    yield from zip(
        start[length >= required_length].tolist(),
        (start + length)[length >= required_length].tolist(),
    )


def _iter_window_matches(
    automaton: SuffixAutomaton, words: list[bytes]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (end offset, state, window length, longest match at that offset) for each window found in ``words``."""
    edges, link, longest, windows, next_window = automaton[:5]
    state = match_length = 0
    for end, word in enumerate(words, start=1):
        while state and word not in edges[state]:
            state = link[state]
            match_length = longest[state]
        if word in edges[state]:
            state = edges[state][word]
            match_length = match_length + 1
        suffix_state = next_window[state]
        while suffix_state:
            for length in windows[suffix_state]:
                if length <= match_length:
                    yield end, suffix_state, length, match_length
            suffix_state = next_window[link[suffix_state]]


def _scan_texts(
    automaton: SuffixAutomaton, texts: list[bytes], earlier: list[dict | None]
) -> list[dict]:
    """Return the scan result for each text, merged with the ``earlier`` hits found by other automata."""
    words = split_words(texts)
    offsets = words.first.tolist()
    defaults = {"n_hit": 0, "longest_match": 0, "spans": [], "item_ids": []}
    results = [
        defaults | (prior or {}) | {"n_words": high - low}
        for prior, low, high in zip(earlier, offsets, offsets[1:])
    ]

    is_hit = np.zeros(len(words.hashes), dtype=bool)
    windows_by_row = defaultdict(
        set, {row: set() for row, prior in enumerate(earlier) if prior}
    )
    for run_start, run_end in _iter_candidate_runs(words, automaton):
        row = int(np.searchsorted(words.first, run_start, side="right")) - 1
        run_words = words.folded[
            words.start[run_start] : words.end[run_end - 1]
        ].split()
        for end, state, length, match_length in _iter_window_matches(
            automaton, run_words
        ):
            is_hit[run_start + end - length : run_start + end] = True
            windows_by_row[row].add((state, length))
            results[row]["longest_match"] = max(
                results[row]["longest_match"], match_length
            )

    for row, windows in windows_by_row.items():
        result = results[row]
        hit_mask = is_hit[offsets[row] : offsets[row + 1]]
        for span in result["spans"]:
            hit_mask[span["start"] : span["end"]] = True
        starts, ends = (
            np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        clean_starts = [
            0,
            *(words.end[offsets[row] + ends - 1] - words.text_start[row]),
        ]
        clean_ends = [
            *(words.start[offsets[row] + starts] - words.text_start[row]),
            None,
        ]
        clean_segments = (
            texts[row][low:high].decode(errors="replace")
            for low, high in zip(clean_starts, clean_ends)
        )
        item_ids = set(result["item_ids"]).union(
            *(automaton.windows[state][length] for state, length in windows)
        )
        result |= {
            "n_hit": int(hit_mask.sum()),
            "spans": [
                {"start": start, "end": end}
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            "item_ids": sorted(item_ids),
            "cut_text": REMOVAL_MARKER.join(clean_segments),
        }
    return results


def _scan_column(
    spark: SparkSession, automaton: SuffixAutomaton, text: Column, earlier: Column
) -> Column:
    """Broadcast the automaton and return a column of scan results for ``text``."""
    broadcast_automaton = spark.sparkContext.broadcast(tuple(automaton))

    @arrow_udf(from_arrow_type(_SCAN_TYPE))
    def scan(texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        results = []
        for rows, text_batch in iter_text_batches(texts):
            results += _scan_texts(
                SuffixAutomaton(*broadcast_automaton.value),
                text_batch,
                prior_hits[rows].to_pylist(),
            )
        return pa.array(results, _SCAN_TYPE)

    # Mark the UDF nondeterministic so that predicate pushdown does not evaluate it a second time.
    return scan.asNondeterministic()(text, earlier)


def _build_automaton_from_items(items: pa.Table, window_words: int) -> SuffixAutomaton:
    return build_automaton(
        items["item_id"].to_pylist(),
        items["text"].cast(pa.binary()).to_pylist(),
        window_words,
    )


def _iter_ngram_hashes(
    words: TokenizedTexts, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start offsets, hashes) of the n-grams within each text, for each n in ``lengths``."""
    words_remaining = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(
        len(words.hashes)
    )
    rolling_hashes = words.hashes
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            start = np.flatnonzero(words_remaining >= length)
            yield length, start, mix64(rolling_hashes[start])
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO + words.hashes[length:]


def _bloom_filter_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the mask of four bits that each window hash sets in its Bloom filter slot."""
    return np.bitwise_or.reduce(
        np.uint64(1) << (hashes >> np.arange(40, 64, 6, dtype=np.uint64)[:, None] & 63)
    )


def _build_window_table(items: DataFrame, window_words: int) -> DataFrame:
    """Return one row per window with its ``hash``, ``length``, Bloom filter ``bits`` and ``shard``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_batch in iter_text_batches(batch["text"]):
                words = split_words(text_batch)
                window_lengths = np.minimum(np.diff(words.first), window_words)
                for length, start, hashes in _iter_ngram_hashes(
                    words, np.unique(window_lengths).tolist()
                ):
                    item_idx = np.searchsorted(words.first, start, side="right") - 1
                    columns = [
                        hashes.view(np.int64),
                        np.full(len(item_idx), length),
                        _bloom_filter_bits(hashes).view(np.int64),
                    ]
                    ngrams = pa.record_batch(columns, ["hash", "length", "bits"])
                    ngrams = ngrams.append_column(
                        "shard", batch["shard"][rows].take(item_idx)
                    )
                    yield ngrams.filter(pa.array(window_lengths[item_idx] == length))

    return materialize(
        items.mapInArrow(
            extract_windows, "hash long, length long, bits long, shard long"
        )
    )


def _find_candidate_runs(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Find the runs of words whose n-grams pass a Bloom filter built from ``windows``.

    Returns the text's ``digest`` and the run's word ``offset``, ``words`` and passing n-gram ``hashes``.
    """
    n_windows, lengths = windows.agg(count("*"), collect_set("length")).first()
    n_slots = min(1 << n_windows.bit_length(), MAX_FILTER_SLOTS)
    slot_masks = (
        windows.groupBy(col("hash").bitwiseAND(n_slots - 1))
        .agg(bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_slots, dtype=np.uint64)
    bloom_filter[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy().view(np.uint64)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_bloom_filter(
        words: TokenizedTexts,
    ) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
        matches = [np.empty((3, 0), dtype=np.int64)]
        for length, start, hashes in _iter_ngram_hashes(words, lengths):
            in_filter = (
                _bloom_filter_bits(hashes)
                & ~broadcast_filter.value[hashes.view(np.int64) & n_slots - 1]
                == 0
            )
            matches.append(
                [
                    start[in_filter],
                    start[in_filter] + length,
                    hashes[in_filter].view(np.int64),
                ]
            )
        matches = np.hstack(matches)
        start, end, hashes = matches[:, matches[0].argsort(kind="stable")]
        # Merge overlapping windows into a single run.
        max_end = np.maximum.accumulate(end)
        run_starts = np.flatnonzero(start >= np.append(0, max_end)[:-1]).tolist()
        for low, high in zip(run_starts, [*run_starts[1:], len(start)]):
            row = np.searchsorted(words.first, start[low], side="right") - 1
            run_text = words.folded[
                words.start[start[low]] : words.end[max_end[high - 1] - 1]
            ]
            yield row, start[low] - words.first[row], b" ".join(
                run_text.split()
            ), hashes[low:high]

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_batch in iter_text_batches(batch["text"]):
                if candidates := list(probe_bloom_filter(split_words(text_batch))):
                    row_idx, *columns = map(list, zip(*candidates))
                    digests = batch["digest"][rows].take(row_idx)
                    yield pa.record_batch(
                        [digests, *columns], ["digest", "offset", "words", "hashes"]
                    )

    return materialize(
        texts.mapInArrow(
            extract_candidates,
            "digest binary, offset long, words binary, hashes array<long>",
        )
    )


def _find_sharded_hits(
    texts: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Scan ``texts`` with one automaton per benchmark shard and return the ``hits`` for each matching ``digest``."""
    windows = _build_window_table(items, window_words)
    candidate_runs = _find_candidate_runs(texts, windows).withColumn(
        "stretch", sha2("words", 256)
    )
    distinct_runs = materialize(
        candidate_runs.select("stretch", "words", "hashes").distinct()
    )
    hash_matches = distinct_runs.select(
        "stretch", explode("hashes").alias("hash")
    ).join(windows, "hash")
    shard_runs = materialize(
        hash_matches.select("stretch", "shard")
        .distinct()
        .join(distinct_runs.drop("hashes"), "stretch")
    )
    part_counts = shard_runs.groupBy("shard").agg(
        ceil(F.sum(F.length("words")) / STRETCH_BYTES_PER_TASK).alias("n_parts")
    )
    part_counts = broadcast_if_small(part_counts)

    def scan_shard(runs: pa.Table, shard_items: pa.Table) -> pa.Table:
        automaton = _build_automaton_from_items(shard_items, window_words)
        results = []
        for _, text_batch in iter_text_batches(runs["words"]):
            results += _scan_texts(automaton, text_batch, [None] * len(text_batch))
        return pa.table(
            {"stretch": runs["stretch"], "scan": pa.array(results, _SCAN_TYPE)}
        )

    salted_runs = shard_runs.join(part_counts, "shard").withColumn(
        "part", pmod(xxhash64("stretch"), col("n_parts"))
    )
    replicated_items = items.join(part_counts, "shard").select(
        col("shard").alias("of_shard"),
        explode(sequence(lit(0), col("n_parts") - 1)),
        "item_id",
        "text",
    )
    offset = col("offset")
    text_spans = transform(
        "scan.spans", lambda span: struct(span["start"] + offset, span["end"] + offset)
    )
    hits = struct(
        flatten(collect_set(text_spans)),
        F.max("scan.longest_match"),
        flatten(collect_set("scan.item_ids")),
    )
    return materialize(
        salted_runs.groupBy("shard", "part")
        .cogroup(replicated_items.groupBy("of_shard", "col"))
        .applyInArrow(
            scan_shard,
            f"stretch string, scan {from_arrow_type(_SCAN_TYPE).simpleString()}",
        )
        .where(col("scan.n_hit") > 0)
        .join(
            candidate_runs.select("stretch", "digest", "offset").distinct(), "stretch"
        )
        .groupBy("digest")
        .agg(hits.cast(f"struct<{_HITS_SCHEMA}>").alias("hits"))
    )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Scan the ``text`` of ``documents`` for windows of the ``benchmark`` items (``item_id``, ``text``).

    Returns two structs per row: ``document`` (the input row, nested to avoid column name collisions) and ``scan``.
    ``scan`` contains ``n_words``, ``n_hit``, ``longest_match`` (in words, among matches that contain a window),
    ``spans`` (ranges of matched words, from ``start`` to ``end``, exclusive), ``item_ids`` (distinct, sorted as
    strings) and ``cut_text`` (the text with each span replaced by a marker, or null if there are no spans).

    Texts are never truncated. A null or empty text has no words, and an item without words has no windows.
    Duplicate documents each produce a row. A duplicate item id counts once, and an item with a null id is matched
    but omitted from ``item_ids``. An empty benchmark matches nothing. Any benchmark larger than ``automaton_bytes``
    takes two passes over the documents: one to find candidate runs, and one to join the hits back to the documents.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    spark = documents.sparkSession
    items = (
        benchmark.where(col("text") != "")
        .select(col("item_id").cast("string"), "text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = math.ceil(total_bytes / automaton_bytes)

    nested_docs = documents.select(struct("*").alias("document"))
    text = col("document.text")
    if n_shards <= 1:
        automaton = _build_automaton_from_items(items.toArrow(), window_words)
        hits = lit(None).cast(f"struct<{_HITS_SCHEMA}>")
    else:
        nested_docs = nested_docs.withColumn("digest", unhex(sha2(text, 256)))
        items = materialize(
            items.withColumn("shard", pmod(xxhash64("item_id", "text"), lit(n_shards)))
        )
        hits_by_digest = _find_sharded_hits(
            nested_docs.select("digest", text), items, window_words
        )
        nested_docs = nested_docs.join(
            broadcast_if_small(hits_by_digest), "digest", "left"
        )
        automaton = build_automaton([], [], window_words)
        hits = col("hits")
    return nested_docs.select(
        "document", _scan_column(spark, automaton, text, hits).alias("scan")
    )


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_coverage: float = 0.5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Replace matched spans with a marker and drop documents whose fraction of matched words exceeds ``max_coverage``.

    All columns are preserved. Rows without hits, including null and empty texts, are returned unchanged. Texts are
    never truncated, duplicate rows are treated identically, and empty input gives empty output.
    """
    return (
        find_benchmark_passages(documents, benchmark, window_words, automaton_bytes)
        .where(col("scan.n_hit") <= max_coverage * col("scan.n_words"))
        .select(
            col("document")
            .withField("text", coalesce("scan.cut_text", "document.text"))
            .alias("document")
        )
        .select("document.*")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by ten-word benchmark windows and the benchmark items matched.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the comma-joined item ids) and
    ``contaminated``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_passages(documents, benchmark).select(
        "document.doc_id",
        "scan.n_words",
        "scan.n_hit",
        size("scan.item_ids").cast("long").alias("n_items"),
        sha2(array_join("scan.item_ids", ","), 256).alias("items_sha256"),
        (col("scan.n_hit") > 0).alias("contaminated"),
    )
