"""Score toxicity with a positive-unlabelled (PU) classifier trained only on confirmed toxic and unlabelled texts.

Unlabelled text is a mixture in which a fraction ``prior`` is toxic. Its negative-class loss, minus ``prior`` times
the same loss on the confirmed texts, therefore estimates the loss on the unlabelled clean texts. Overfitting drives
this estimate below zero, so training switches to gradient ascent whenever it is negative. This is the non-negative
PU risk estimator of Kiryo et al. (2017).

The model is linear in the densities of words and word stems. In text without spaces, a stem starts at every
character. Spark selects the vocabulary from document frequencies over all unlabelled text and scores every document;
only the fit runs in NumPy, on a sample bounded in both rows and bytes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    log,
    octet_length,
    pmod,
    shiftright,
    size,
    xxhash64,
)

from cellweave.functions.storage import ensure_checkpoint_dir
from cellweave.llm.words import (
    hash_spans,
    concat_ranges,
    split_words,
    iter_text_batches,
)

STEM_BYTES = 4
# Scripts written without spaces have UTF-8 lead bytes at or above this value. Their stems are character bigrams.
WIDE_LEAD_BYTE = 0xE0
WIDE_STEM_BYTES = 6
# Longer tokens are treated as unsegmented runs of words, estimated at one word per RUN_BYTES_PER_WORD bytes.
LONGEST_WORD_BYTES = 24
RUN_BYTES_PER_WORD = 6
# Density is occurrences per 100 words. This is added to every text's word count so that a single word in a very
# short text is not overweighted.
SMOOTHING_WORDS = 100
# Feature selection thresholds: a term's frequency in toxic texts relative to all texts, and its log-likelihood ratio.
MIN_ENRICHMENT = 1.5
MIN_EVIDENCE = 4.0
# Size of the Bloom filter that lets tasks skip most non-candidate terms. Fixed regardless of the number of terms.
SIEVE_BYTES = 2**20


class ToxicityModel(NamedTuple):
    """A linear model whose logit is ``bias`` plus ``weights`` times the densities of the hashed ``terms``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class TermDensityMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, with ``n_rows`` texts by the model's terms."""

    n_rows: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(
            self.row, self.value * weights[self.term], self.n_rows
        )

    def gradient(self, logit_grads: np.ndarray, n_terms: int) -> np.ndarray:
        """Return the mean loss gradient with respect to the weights and bias, given per-row logit gradients."""
        return (
            np.append(
                np.bincount(self.term, self.value * logit_grads[self.row], n_terms),
                logit_grads.sum(),
            )
            / self.n_rows
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _extract_term_occurrences(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each text.

    Stems are taken from the start of longer words and from every subsequent character of an unsegmented run.
    """
    words = split_words(texts)
    data = np.frombuffer(words.folded, np.uint8)
    lengths = words.end - words.start
    rows = np.repeat(np.arange(len(texts)), np.diff(words.first))
    long_words = np.flatnonzero(lengths > STEM_BYTES)
    runs = np.flatnonzero(
        (lengths > LONGEST_WORD_BYTES) | (data[words.start] >= WIDE_LEAD_BYTE)
    )

    word_ids = np.append(long_words, np.repeat(runs, lengths[runs] - 1))
    start = np.append(
        words.start[long_words], concat_ranges(words.start[runs] + 1, lengths[runs] - 1)
    )
    end = start + np.where(data[start] >= WIDE_LEAD_BYTE, WIDE_STEM_BYTES, STEM_BYTES)
    is_stem = (data[start] & 0xC0 != 0x80) & (end <= words.end[word_ids])
    stem_hashes = ~hash_spans(words.folded, start[is_stem], end[is_stem])
    n_words = np.diff(words.first) + np.bincount(
        rows[runs], lengths[runs] // RUN_BYTES_PER_WORD, len(texts)
    )
    return (
        np.append(rows, rows[word_ids[is_stem]]),
        np.append(words.hashes, stem_hashes).view(np.int64),
        n_words,
    )


def _compute_term_densities(
    texts: list[bytes], vocabulary: pd.Index
) -> TermDensityMatrix:
    """Compute the density of each vocabulary term in each text."""
    rows, hashes, n_words = _extract_term_occurrences(texts)
    term_ids = vocabulary.get_indexer(hashes)
    packed_keys, counts = np.unique(
        (rows << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    row, term = np.divmod(packed_keys, 1 << 32)
    return TermDensityMatrix(
        len(texts), row, term, 100 * counts / (n_words[row] + SMOOTHING_WORDS)
    )


def _compute_document_frequencies(
    texts: DataFrame, bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Compute the document frequency ``n`` of each ``term``, optionally only for terms matching ``bloom_filter``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_batch in iter_text_batches(batch["text"]):
                rows, hashes, _ = _extract_term_occurrences(text_batch)
                if bloom_filter is not None:
                    matches = np.flatnonzero(
                        bloom_filter[hashes >> 3 & len(bloom_filter) - 1]
                        >> (hashes & 7)
                        & 1
                    )
                    rows, hashes = rows[matches], hashes[matches]
                term_ids, unique_hashes = pd.factorize(hashes)
                doc_counts = np.bincount(pd.unique(rows << 32 | term_ids) & 0xFFFFFFFF)
                yield pa.record_batch({"term": unique_hashes, "n": doc_counts})

    return (
        texts.select("text")
        .mapInArrow(count_terms, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )


def _build_bloom_filter(terms: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter over the ``term`` column."""
    byte_index = shiftright("term", 3).bitwiseAND(SIEVE_BYTES - 1)
    bit_mask = call_function("shiftleft", lit(1), col("term").bitwiseAND(7).cast("int"))
    nonzero_bytes = terms.groupBy(byte_index).agg(bit_or(bit_mask)).toArrow()
    bloom_filter = np.zeros(SIEVE_BYTES, dtype=np.uint8)
    bloom_filter[nonzero_bytes[0].to_numpy()] = nonzero_bytes[1].to_numpy()
    return bloom_filter


def _select_enriched_terms(
    toxic: DataFrame, texts: DataFrame, n_texts: int
) -> DataFrame:
    """Select each ``term`` that is overrepresented in toxic texts, with its log-likelihood ratio as ``evidence``."""
    candidates = (
        _compute_document_frequencies(toxic)
        .where(col("n") > 1)
        .toDF("term", "observed")
        .checkpoint()
    )
    observed = col("observed")
    expected = col("n") * (toxic.count() / n_texts)
    return (
        candidates.join(
            _compute_document_frequencies(texts, _build_bloom_filter(candidates)).hint(
                "merge"
            ),
            "term",
        )
        .where(observed >= MIN_ENRICHMENT * expected)
        .select(
            "term",
            (observed * log(observed / expected) - (observed - expected)).alias(
                "evidence"
            ),
        )
        .where(col("evidence") >= MIN_EVIDENCE)
    )


def _take_bounded_sample(
    rows: DataFrame, n_bytes: Column, max_rows: int, max_bytes: int
) -> DataFrame:
    """Take rows in ``draw`` order up to the row and byte limits, skipping any ``draw`` group that alone exceeds one."""
    groups = (
        rows.groupBy("draw")
        .agg(
            count("*").alias("n_rows"),
            F.sum(coalesce(n_bytes, lit(0))).alias("n_bytes"),
        )
        .where((col("n_rows") <= max_rows) & (col("n_bytes") <= max_bytes))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    within_limits = (groups["n_rows"].to_numpy().cumsum() <= max_rows) & (
        groups["n_bytes"].to_numpy().cumsum() <= max_bytes
    )
    sampled_keys = rows.sparkSession.createDataFrame(
        pa.table({"draw": groups["draw"].to_numpy()[within_limits]})
    )
    return rows.join(broadcast(sampled_keys), "draw", "left_semi")


def _sample_densities(
    texts: DataFrame, terms: np.ndarray, max_rows: int, max_bytes: int
) -> TermDensityMatrix:
    """Collect term densities for texts sampled by ``_take_bounded_sample``, counting 8 bytes per nonzero entry."""

    @arrow_udf("array<struct<term: int, value: float>>")
    def compute_densities(batch: pa.Array) -> pa.Array:
        vocabulary, chunks = pd.Index(terms), []
        for _, text_batch in iter_text_batches(batch):
            matrix = _compute_term_densities(text_batch, vocabulary)
            cells = pa.record_batch(
                {
                    "term": matrix.term.astype(np.int32),
                    "value": matrix.value.astype(np.float32),
                }
            )
            offsets = np.searchsorted(
                matrix.row, np.arange(len(text_batch) + 1)
            ).astype(np.int32)
            chunks.append(pa.ListArray.from_arrays(offsets, cells.to_struct_array()))
        return pa.concat_arrays(chunks)

    densities = texts.select(
        "draw", compute_densities("text").alias("cells")
    ).checkpoint()
    sample = _take_bounded_sample(
        densities, 8 * size("cells").cast("long"), max_rows, max_bytes
    )
    rows = sample.orderBy("draw", "cells").toArrow()["cells"].combine_chunks()
    term, value = (np.asarray(field) for field in rows.flatten().flatten())
    return TermDensityMatrix(
        len(rows), np.asarray(rows.value_parent_indices()), term.astype(np.int64), value
    )


def fit_non_negative_risk(
    toxic: TermDensityMatrix,
    unlabelled: TermDensityMatrix,
    prior: float,
    start: np.ndarray,
    steps: int = 400,
    weight_decay: float = 1e-4,
) -> np.ndarray:
    """Minimize the non-negative risk under the sigmoid loss with Adam. The last model parameter is the bias.

    Weights are clipped at zero because every term was selected as a positive indicator of toxicity.
    """
    parameters, n_terms = start.copy(), len(start) - 1
    first_moment, second_moment = np.zeros((2, len(start)))
    for step in range(1, steps + 1):
        p_toxic = _sigmoid(toxic.logits(parameters[:-1], parameters[-1]))
        p_unlabelled = _sigmoid(unlabelled.logits(parameters[:-1], parameters[-1]))
        toxic_gradient = toxic.gradient(p_toxic * (1 - p_toxic), n_terms)
        clean_gradient = (
            unlabelled.gradient(p_unlabelled * (1 - p_unlabelled), n_terms)
            - prior * toxic_gradient
        )
        clean_risk = p_unlabelled.mean() - prior * p_toxic.mean()
        gradient = (
            clean_gradient - prior * toxic_gradient
            if clean_risk >= 0
            else -clean_gradient
        )
        gradient[:-1] += weight_decay * prior * parameters[:-1]

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        lr = 0.1 * (1 - step / (steps + 1))
        parameters -= (
            lr
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-3 * prior)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def train_toxicity_model(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 20_000,
    max_unlabelled: int = 100_000,
    max_sample_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train a model on ``documents`` (``doc_id``, ``text``), using those in ``toxic_ids`` as confirmed positives.

    ``prior`` is the fraction of all documents that are toxic, confirmed or not. The fit uses at most ``max_toxic``
    positives and ``max_unlabelled`` documents from the whole corpus, sampled by hash; term statistics cover all
    documents. The vocabulary contains every term that occurs in multiple sampled positives and passes feature
    selection. ``max_sample_bytes`` limits the text size of the sampled positives, and therefore the model size, as
    well as each of the two sparse training matrices. Texts are included in full or skipped, never truncated.

    Null text is treated as empty, duplicate rows are each counted, and ids with no matching document are ignored,
    as are other columns. If there are no positives or no discriminative terms, the model predicts the prior for
    every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1.")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    baseline_model = ToxicityModel(
        np.empty(0, dtype=np.int64), np.empty(0), math.log(prior / (1 - prior))
    )
    texts = documents.select("doc_id", "text", xxhash64("doc_id").alias("draw"))
    n_texts = texts.count()
    if not n_texts:
        return baseline_model

    ensure_checkpoint_dir(documents.sparkSession)
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("size")).join(
        toxic_ids, "doc_id", "left_semi"
    )
    sampled_ids = _take_bounded_sample(
        sizes.checkpoint(), col("size"), max_toxic, max_sample_bytes
    ).select("doc_id")
    toxic = texts.join(broadcast(sampled_ids), "doc_id", "left_semi").checkpoint()
    enriched_terms = (
        _select_enriched_terms(toxic, texts, n_texts).toArrow().sort_by("term")
    )
    if not len(enriched_terms):
        return baseline_model
    terms = enriched_terms["term"].to_numpy()
    evidence = enriched_terms["evidence"].to_numpy()

    is_sampled = pmod("draw", lit(n_texts)) < max_unlabelled
    toxic_matrix = _sample_densities(toxic, terms, max_toxic, max_sample_bytes)
    unlabelled_matrix = _sample_densities(
        texts.where(is_sampled), terms, max_unlabelled, max_sample_bytes
    )
    if not toxic_matrix.n_rows or not unlabelled_matrix.n_rows:
        return baseline_model
    initial_parameters = np.append(evidence / evidence.max(), baseline_model.bias)
    parameters = fit_non_negative_risk(
        toxic_matrix, unlabelled_matrix, prior, initial_parameters
    )
    return ToxicityModel(terms, parameters[:-1], float(parameters[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, a score between 0 and 1 computed over the full ``text``.

    Null or empty text scores the same as text with no toxic terms. All rows are kept, including duplicates. An
    existing ``toxicity`` column is replaced and other columns pass through. Empty input gives empty output.
    """

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        vocabulary = pd.Index(model.terms)
        logits = [
            _compute_term_densities(texts, vocabulary).logits(model.weights, model.bias)
            for _, texts in iter_text_batches(batch)
        ]
        return pa.array(_sigmoid(np.concatenate(logits)))

    return documents.withColumn("toxicity", score("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a 75% split, using documents labelled toxic as positives, and score every document.

    Negative labels are used only to estimate the prior. Returns ``doc_id``, ``held_out`` (excluded from training),
    ``score`` and ``predicted``, which is 1 when the score is at least 0.3.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .where(~held_out)
        .select("doc_id", "toxic")
        .distinct()
    )

    # Overestimating the prior causes false positives, while a slight underestimate has little effect,
    # so subtract one standard error from the estimate.
    n_toxic, n_labelled = labels.agg(
        count_if(col("toxic") == 1), count("toxic")
    ).first()
    prior = (n_toxic - math.sqrt(n_toxic)) / max(n_labelled, 1)

    model = train_toxicity_model(
        documents.where(~held_out), labels.where(col("toxic") == 1), prior
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )
