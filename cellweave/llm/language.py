"""Identify languages with one interpolated Kneser-Ney character model per language.

Each text is normalized to lowercase letters, with every run of other characters collapsed to one boundary symbol.
It is assigned the language with the lowest cost (cross-entropy in bits per symbol). It is rejected if even that
cost is far above the cost of the language's held-out texts, as happens for unknown languages and noise.

A model underestimates the cost of its own training texts, even noise. To avoid this leakage, texts are assigned to
folds by hash, and a training corpus is scored out of fold, using models built from the other folds' counts.

A symbol takes 16 bits and is never 0, so up to four pack into one 64-bit integer with the last symbol in the high
bits. Shifting right drops the first symbol, and masking drops the last. Spark counts the n-grams of all training
texts and derives the Kneser-Ney statistics. The resulting tables are broadcast up to a size limit, most frequent
contexts first. N-grams with any other context are looked up with a join, so the limit does not affect results.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    crc32,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    log2,
    median,
    pmod,
    posexplode,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from cellweave.functions.counts import broadcast_if_small, collect_bounded
from cellweave.functions.storage import ensure_checkpoint_dir
from cellweave.llm.words import mix64, iter_text_batches

NGRAM_ORDER = 4
SYMBOL_BITS = 16
BOUNDARY = 1
UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
WINDOW_SYMBOLS = 1 << 21
NUM_FOLDS = 10
# Models are indexed by their held-out fold. This index is for the models trained on all texts.
NO_FOLD = NUM_FOLDS
# Texts above this multiple of their language's median cost are mislabelled and must not raise the rejection threshold.
MISLABELLED_RATIO = 2
# A language's held-out variance is smoothed with this many pseudo-observations of unit variance, so that a small
# sample does not make the model overconfident. A language without held-out texts is expected to cost DEFAULT_BITS.
PRIOR_TEXTS = 4
DEFAULT_BITS = 4.0
# Variance of a single symbol's cost, which accounts for the noisier costs of short texts.
SYMBOL_VARIANCE = 4.0


class CharacterModel(NamedTuple):
    """``P(symbol | context) = share[context + symbol] + backoff[context] * P(symbol | shorter context)``.

    ``grams`` and ``contexts`` are sorted hashes. Unseen n-grams have share 0, and unseen contexts have backoff 1.
    """

    grams: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


UNIFORM_MODEL = CharacterModel(*np.empty((4, 0)))


class LanguageModels(NamedTuple):
    """Per-language models, with the mean and variance of each language's cross-entropy on its own texts.

    ``without_fold`` is the part that is broadcast. If the models exceed the broadcast limit, it holds only the
    n-grams of ``common_contexts`` (sorted hashes), and ``all_grams`` holds the full set. ``is_unproven`` flags
    languages whose texts all fall in one fold, which therefore cannot be held out.
    """

    languages: list[str]
    without_fold: list[list[CharacterModel]]
    mean_bits: np.ndarray
    variance: np.ndarray
    is_unproven: np.ndarray
    common_contexts: np.ndarray | None = None
    all_grams: DataFrame | None = None

    @property
    def models(self) -> list[CharacterModel]:
        """The models trained on all texts."""
        return self.without_fold[NO_FOLD]


def _build_symbol_table() -> np.ndarray:
    """Map every code point to a symbol. Letters beyond 16 bits share the surrogate range."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    uppercase = np.flatnonzero(np.strings.isupper(code_points.view("<U1")))
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase.tolist()
    ]
    return np.where(
        is_letter,
        np.where(code_points >> 16, 0xD800 | code_points & 0x7FF, code_points),
        BOUNDARY,
    ).astype("<u2")


def _extract_ngrams(
    texts: list[bytes], symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of ``texts`` as a strided view over their symbols, and each text's start offset.

    Each text is followed by ``NGRAM_ORDER - 1`` padding n-grams, which reset the context for the next text.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    padding = " " * (NGRAM_ORDER - 1)
    joined = padding + f" {padding}".join([*decoded, ""])
    symbols = symbol_table[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
    starts = np.cumsum([0] + [len(text) + NGRAM_ORDER for text in decoded])

    keep_mask = symbols != BOUNDARY
    keep_mask[1:] |= symbols[:-1] != BOUNDARY
    keep_mask[starts[:, None] + np.arange(NGRAM_ORDER - 1)] = True
    symbols = symbols[keep_mask]
    ngrams = np.ndarray(len(symbols) - NGRAM_ORDER + 1, "<u8", symbols, strides=(2,))
    return ngrams, starts - np.searchsorted(np.flatnonzero(~keep_mask), starts)


def _is_padding(ngrams: np.ndarray) -> np.ndarray:
    """Flag padding n-grams, the only ones that end in two boundary symbols."""
    return (
        ngrams >> np.uint64(SYMBOL_BITS * (NGRAM_ORDER - 2))
        == BOUNDARY << SYMBOL_BITS | BOUNDARY
    )


def _is_rare(ngrams: np.ndarray, common_contexts: np.ndarray | None) -> np.ndarray:
    """Flag n-grams whose context was not broadcast, so the broadcast models may lack part of their probability."""
    if common_contexts is None:
        return np.zeros(len(ngrams), bool)
    contexts = mix64(ngrams & np.uint64((1 << SYMBOL_BITS * (NGRAM_ORDER - 1)) - 1))
    return (
        common_contexts.take(np.searchsorted(common_contexts, contexts), mode="clip")
        != contexts
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of each batch by language and fold."""
    symbol_table = _build_symbol_table()
    for batch in batches:
        labels = batch.select(["lang", "fold"]).to_pandas()
        for (lang, fold), rows in labels.groupby(["lang", "fold"]).indices.items():
            partial_counts = []
            for _, texts in iter_text_batches(batch["text"].take(rows)):
                ngrams, _ = _extract_ngrams(texts, symbol_table)
                for start in range(0, len(ngrams), WINDOW_SYMBOLS):
                    codes, uniques = pd.factorize(
                        ngrams[start : start + WINDOW_SYMBOLS].copy(), size_hint=1 << 15
                    )
                    partial_counts.append(
                        pd.Series(np.bincount(codes), uniques)[~_is_padding(uniques)]
                    )
            counts = pd.concat(partial_counts).groupby(level=0).sum()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "fold": np.full(len(counts), fold, np.int64),
                    "gram": counts.index.to_numpy(np.uint64).view(np.int64),
                    "n": counts.to_numpy(np.int64),
                }
            )


def _estimate_discounted_probabilities(fold_counts: DataFrame) -> DataFrame:
    """Estimate discounted probabilities from highest-order n-gram counts (``lang``, ``fold``, ``gram``, ``n``).

    Returns ``lang``, ``gram``, ``context`` and ``shares`` for the n-grams of every order. ``shares`` and all
    intermediate counts are arrays indexed by held-out fold, with 0 where no other fold contains the n-gram.
    """
    out_of_fold_counts = [
        when(col("fold") != fold, col("n")).otherwise(0)
        for fold in range(NUM_FOLDS + 1)
    ]
    counts = [col("counts")[fold] for fold in range(NUM_FOLDS + 1)]

    # The highest order uses raw counts. Lower orders use continuation counts (distinct preceding symbols).
    highest_order = fold_counts.groupBy(
        "lang", lit(NGRAM_ORDER).alias("order"), "gram"
    ).agg(array(*(F.sum(n) for n in out_of_fold_counts)).alias("counts"))
    suffixes = [
        struct(
            lit(order).alias("order"),
            shiftrightunsigned("gram", SYMBOL_BITS * (NGRAM_ORDER - order - 1)).alias(
                "extended"
            ),
        )
        for order in range(1, NGRAM_ORDER)
    ]
    lower_orders = (
        highest_order.select("lang", inline(array(*suffixes)), "counts")
        .groupBy("lang", "order", "extended")
        .agg(array(*(F.sum(n) for n in counts)).alias("counts"))
        .groupBy(
            "lang", "order", shiftrightunsigned("extended", SYMBOL_BITS).alias("gram")
        )
        .agg(array(*(count_if(n > 0) for n in counts)).alias("counts"))
    )
    masks = array(
        *(
            lit((1 << SYMBOL_BITS * length) - 1).cast("long")
            for length in range(NGRAM_ORDER)
        )
    )
    # A context has at most one n-gram per symbol, so its window partition is small.
    ngrams = (
        highest_order.unionByName(lower_orders)
        .withColumn("context", col("gram").bitwiseAND(element_at(masks, col("order"))))
        .withColumn(
            "totals",
            array(
                *(F.sum(n).over(Window.partitionBy("lang", "context")) for n in counts)
            ),
        )
        .checkpoint()
    )

    singletons, doubletons = (
        [greatest(count_if(n == freq), lit(1)) for n in counts] for freq in (1, 2)
    )
    discounts = ngrams.groupBy("lang", "order").agg(
        array(*(n1 / (n1 + 2 * n2) for n1, n2 in zip(singletons, doubletons))).alias(
            "discounts"
        )
    )
    discounted_probs = transform(
        "counts",
        lambda n, fold: when(
            n > 0, (n - col("discounts")[fold]) / col("totals")[fold]
        ).otherwise(0.0),
    )
    return ngrams.join(broadcast(discounts), ["lang", "order"]).select(
        "lang", "gram", "context", discounted_probs.alias("shares")
    )


def _select_common_contexts(
    fold_counts: DataFrame, ngrams: DataFrame, max_grams: int
) -> DataFrame:
    """Select the most frequent contexts that fit in ``max_grams`` model entries, always including the empty one.

    A context is at least as frequent as any that extends it, so all of its backoff contexts are selected too.
    """
    full_context = col("gram").bitwiseAND((1 << SYMBOL_BITS * (NGRAM_ORDER - 1)) - 1)
    backoff_chain = array(
        *(
            shiftrightunsigned(full_context, SYMBOL_BITS * n_dropped)
            for n_dropped in range(NGRAM_ORDER)
        )
    )
    contexts = (
        fold_counts.select(explode(backoff_chain).alias("context"), "n")
        .groupBy("context")
        .agg(F.sum("n").alias("uses"))
        .join(
            ngrams.groupBy("context").agg(F.sum(size("shares")).alias("grams")),
            "context",
        )
    )
    # The unpartitioned window is small: N occurrences give at most sqrt(2N) distinct frequencies.
    within_budget = (
        contexts.groupBy("uses")
        .agg(F.sum("grams").alias("grams"))
        .withColumn("grams_so_far", F.sum("grams").over(Window.orderBy(desc("uses"))))
        .where(col("grams_so_far") <= max_grams)
    )
    min_frequency = within_budget.agg(F.min("uses")).first()[0]
    return contexts.where(
        (col("uses") >= lit(min_frequency)) | (col("context") == 0)
    ).select("context")


def _collect_models(
    ngrams: DataFrame, languages: list[str]
) -> list[list[CharacterModel]]:
    """Collect n-grams to the driver as sorted lookup tables, indexed by held-out fold and language."""
    table = ngrams.toArrow()
    models = [[] for _ in range(NUM_FOLDS + 1)]
    for language in languages:
        lang_table = table.filter(pc.field("lang") == language)
        hashes = mix64(lang_table["gram"].to_numpy().view(np.uint64))
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        contexts, context_idx = np.unique(
            mix64(lang_table["context"].to_numpy().view(np.uint64))[sort_order],
            return_inverse=True,
        )
        discounted_probs = (
            pc.list_flatten(lang_table["shares"])
            .to_numpy()
            .reshape(len(lang_table), NUM_FOLDS + 1)
        )
        for held_out_fold, fold_models in enumerate(models):
            fold_probs = discounted_probs[sort_order, held_out_fold]
            # The probability mass removed by discounting becomes the context's backoff weight.
            fold_models.append(
                CharacterModel(
                    hashes,
                    fold_probs,
                    contexts,
                    1 - np.bincount(context_idx, fold_probs),
                )
            )
    return models


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up the values of ``query_keys`` in the sorted ``keys``, using ``default`` for missing keys."""
    if not len(keys):
        return np.full(len(query_keys), default)
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[positions] == query_keys, values[positions], default)


def compute_ngram_probabilities(
    models: list[CharacterModel], ngrams: np.ndarray, order: int = NGRAM_ORDER
) -> np.ndarray:
    """Compute the probability of each n-gram's last symbol given its context, with one row per model."""
    if order == 0:
        return np.full((len(models), len(ngrams)), 1 / (2**SYMBOL_BITS - 1))
    suffix_codes, suffixes = pd.factorize(ngrams >> np.uint64(SYMBOL_BITS))
    probabilities = compute_ngram_probabilities(models, suffixes, order - 1)[
        :, suffix_codes
    ]
    hashes = mix64(ngrams)
    contexts = mix64(ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1))
    for model, row in zip(models, probabilities):
        row *= _look_up(model.contexts, model.backoff, contexts, 1.0)
        row += _look_up(model.grams, model.share, hashes, 0.0)
    return probabilities


def _compute_text_costs(
    models: list[CharacterModel],
    texts: list[bytes],
    symbol_table: np.ndarray,
    common_contexts: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost in bits per text (row) and model (column), excluding rare n-grams, and symbols per text."""
    ngrams, offsets = _extract_ngrams(texts, symbol_table)
    bits = np.zeros((len(texts), len(models)))
    for start in range(0, len(ngrams), WINDOW_SYMBOLS):
        codes, uniques = pd.factorize(
            ngrams[start : start + WINDOW_SYMBOLS].copy(), size_hint=1 << 15
        )
        is_skipped = _is_padding(uniques) | _is_rare(uniques, common_contexts)
        costs = np.where(
            is_skipped, 0.0, -np.log2(compute_ngram_probabilities(models, uniques))
        )
        rows = np.flatnonzero(
            (offsets[:-1] < start + len(codes)) & (offsets[1:] > start)
        )
        for column, cost in enumerate(costs):
            bits[rows, column] += np.add.reduceat(
                cost.take(codes), np.maximum(offsets[rows] - start, 0)
            )
    return bits, np.diff(offsets) - (NGRAM_ORDER - 1)


def _compute_rare_ngram_costs(
    texts: DataFrame, lang_models: LanguageModels
) -> DataFrame:
    """Compute the per-language cost (``bits``) of rare n-grams for each text ``digest``, holding out ``left_out``."""
    common_contexts = texts.sparkSession.sparkContext.broadcast(
        lang_models.common_contexts
    )

    def count_rare_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        symbol_table = _build_symbol_table()
        for batch in batches:
            for rows, text_batch in iter_text_batches(batch["text"]):
                ngrams, offsets = _extract_ngrams(text_batch, symbol_table)
                is_rare = []
                for start in range(0, len(ngrams), WINDOW_SYMBOLS):
                    codes, uniques = pd.factorize(
                        ngrams[start : start + WINDOW_SYMBOLS].copy(), size_hint=1 << 15
                    )
                    is_rare.append(
                        (
                            _is_rare(uniques, common_contexts.value)
                            & ~_is_padding(uniques)
                        )[codes]
                    )
                positions = np.flatnonzero(np.concatenate(is_rare))
                occurrences = pd.DataFrame(
                    {
                        "row": np.searchsorted(offsets, positions, "right") - 1,
                        "gram": ngrams[positions],
                    }
                )
                counts = occurrences.groupby(
                    ["row", "gram"], as_index=False, sort=False
                ).size()
                yield (
                    batch.select(["digest", "left_out"])
                    .take(rows.start + counts["row"].to_numpy(np.int64))
                    .append_column(
                        "gram",
                        pa.array(counts["gram"].to_numpy(np.uint64).view(np.int64)),
                    )
                    .append_column("n", pa.array(counts["size"].to_numpy(np.int64)))
                )

    # Duplicate texts produce identical rows, so deduplicate to avoid double counting.
    rare_counts = (
        texts.mapInArrow(
            count_rare_ngrams, "digest binary, left_out int, gram long, n long"
        )
        .distinct()
        .checkpoint()
    )
    lookup_keys = rare_counts.select("left_out", "gram").distinct()
    fold_ngrams = lang_models.all_grams.select(
        "lang", "gram", "context", posexplode("shares").alias("left_out", "share")
    )
    discounted_probs = fold_ngrams.drop("context")
    backoffs = fold_ngrams.groupBy("left_out", "lang", "context").agg(
        (1 - F.sum("share")).alias("backoff")
    )

    # Same recursion as compute_ngram_probabilities, from order 0 up. Rows per join key are bounded by alphabet size.
    probabilities = texts.sparkSession.range(NUM_FOLDS + 1, numPartitions=1).select(
        col("id").cast("int").alias("left_out"),
        explode(lit(lang_models.languages)).alias("lang"),
        lit(0).cast("long").alias("gram"),
        lit(1 / (2**SYMBOL_BITS - 1)).alias("probability"),
    )
    for order in range(1, NGRAM_ORDER + 1):
        probabilities = (
            lookup_keys.withColumn(
                "gram", shiftrightunsigned("gram", SYMBOL_BITS * (NGRAM_ORDER - order))
            )
            .distinct()
            .withColumn("suffix", shiftrightunsigned("gram", SYMBOL_BITS))
            .withColumn(
                "context", col("gram").bitwiseAND((1 << SYMBOL_BITS * (order - 1)) - 1)
            )
            .join(
                probabilities.withColumnRenamed("gram", "suffix"),
                ["left_out", "suffix"],
            )
            .join(discounted_probs, ["left_out", "lang", "gram"], "left")
            .join(backoffs, ["left_out", "lang", "context"], "left")
            .fillna({"share": 0.0, "backoff": 1.0})
            .withColumn(
                "probability", col("share") + col("backoff") * col("probability")
            )
            .select("left_out", "lang", "gram", "probability")
        )
    return (
        rare_counts.join(probabilities, ["left_out", "gram"])
        .groupBy("digest", "lang")
        .agg(F.sum(-col("n") * log2("probability")).alias("bits"))
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("lang", "bits")))["bits"].alias("bits"))
    )


def _build_prediction(
    documents: DataFrame,
    lang_models: LanguageModels,
    false_rejection_rate: float,
    out_of_fold: bool,
) -> tuple[DataFrame, Column]:
    """Return the documents joined to any rare n-gram costs, and the prediction column for ``identify_languages``."""
    spark = documents.sparkSession
    common_contexts = lang_models.common_contexts
    held_out_fold = (
        pmod(xxhash64("text"), lit(NUM_FOLDS)).cast("int")
        if out_of_fold
        else lit(NO_FOLD)
    )
    rare_bits_col = array_repeat(lit(0.0), len(lang_models.languages))
    if lang_models.all_grams is not None:
        digest = unhex(sha2("text", 256))
        keyed_texts = documents.select(
            digest.alias("digest"), held_out_fold.alias("left_out"), "text"
        )
        rare_costs = broadcast_if_small(
            _compute_rare_ngram_costs(keyed_texts, lang_models).checkpoint()
        )
        documents = documents.join(rare_costs, digest == rare_costs["digest"], "left")
        rare_bits_col = coalesce(rare_costs["bits"], rare_bits_col)

    broadcast_models = spark.sparkContext.broadcast(
        [[tuple(model) for model in models] for models in lang_models.without_fold]
    )
    languages = np.array(lang_models.languages, dtype=object)
    mean_bits = lang_models.mean_bits
    variance = lang_models.variance
    is_unproven = lang_models.is_unproven

    @arrow_udf(
        "struct<lang: string, bits: double, score: double, rejected: boolean, unproven: boolean>"
    )
    def predict(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        models_by_fold = [
            [CharacterModel(*model) for model in models]
            for models in broadcast_models.value
        ]
        symbol_table = _build_symbol_table()
        for texts, held_out_folds, rare_bits in batches:
            bits = np.zeros((len(texts), len(languages)))
            n_symbols = np.zeros(len(texts), np.int64)
            for fold in held_out_folds.unique().to_pylist():
                rows = np.flatnonzero(held_out_folds.to_numpy() == fold)
                text_batches = iter_text_batches(texts.take(rows))
                costs = [
                    _compute_text_costs(
                        models_by_fold[fold], batch, symbol_table, common_contexts
                    )
                    for _, batch in text_batches
                ]
                bits[rows], n_symbols[rows] = map(np.concatenate, zip(*costs))
            bits += rare_bits.flatten().to_numpy().reshape(bits.shape)
            has_letters = n_symbols > 0
            n_symbols = np.maximum(n_symbols, 1)
            best_idx = bits.argmin(axis=1)
            min_bits = bits.min(axis=1)
            posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            # Cantelli's inequality bounds the fraction of a language's own texts that cost at least this much.
            excess_bits = np.maximum(min_bits / n_symbols - mean_bits[best_idx], 0)
            typicality = has_letters / (
                1 + excess_bits**2 / (variance[best_idx] + SYMBOL_VARIANCE / n_symbols)
            )
            yield pa.record_batch(
                {
                    "lang": pa.array(
                        np.where(has_letters, languages[best_idx], UNDETERMINED),
                        pa.string(),
                    ),
                    "bits": pa.array(min_bits / n_symbols, mask=~has_letters),
                    "score": posterior * typicality,
                    "rejected": ~has_letters | (typicality < false_rejection_rate),
                    "unproven": has_letters & is_unproven[best_idx],
                }
            ).to_struct_array()

    return documents, predict("text", held_out_fold, rare_bits_col)


def train_language_models(
    training_data: DataFrame, max_grams: int = 4_000_000
) -> LanguageModels:
    """Train a model for each ``lang`` on all of its ``text``, and calibrate its expected cross-entropy.

    Calibration scores each distinct text once, out of fold. A single-fold (unproven) language has no out-of-fold
    models and keeps the default cost. No n-grams are pruned. ``max_grams`` limits how many are broadcast across all
    languages and folds; unigrams are always broadcast.

    Rows with a null text or language are skipped, duplicate rows count once per occurrence, and other columns are
    ignored. If no labelled text contains a letter, the result is one uniform model, ``und``, that accepts any text.
    """
    spark = training_data.sparkSession
    ensure_checkpoint_dir(spark)
    texts = training_data.where(
        col("lang").isNotNull() & col("text").isNotNull()
    ).select("lang", "text", pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold"))
    counts = (
        texts.mapInArrow(_count_ngrams, "lang string, fold long, gram long, n long")
        .groupBy("lang", "fold", "gram")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    single_fold_flags = counts.groupBy("lang").agg(
        (F.min("fold") == F.max("fold")).alias("is_unproven")
    )
    single_fold_flags = dict(collect_bounded(single_fold_flags, MAX_LANGUAGES))
    languages = list(single_fold_flags)
    is_unproven = np.array(list(single_fold_flags.values()))
    if not languages:
        uniform_models = [[UNIFORM_MODEL]] * (NUM_FOLDS + 1)
        return LanguageModels(
            [UNDETERMINED],
            uniform_models,
            np.array([float(SYMBOL_BITS)]),
            np.ones(1),
            np.ones(1, bool),
        )

    is_single_fold = col("lang").isin(
        [language for language in languages if single_fold_flags[language]]
    )
    counts = counts.withColumn("fold", when(is_single_fold, -1).otherwise(col("fold")))
    ngrams = _estimate_discounted_probabilities(counts)
    if ngrams.count() * (NUM_FOLDS + 1) <= max_grams:
        models, common_contexts, all_ngrams = (
            _collect_models(ngrams, languages),
            None,
            None,
        )
    else:
        selected_contexts = _select_common_contexts(counts, ngrams, max_grams)
        models = _collect_models(
            ngrams.join(broadcast(selected_contexts), "context", "left_semi"), languages
        )
        common_contexts = np.unique(
            np.concatenate([model.contexts for model in models[NO_FOLD]])
        )
        all_ngrams = ngrams

    mean_bits = np.full(len(languages), DEFAULT_BITS)
    variance = np.ones(len(languages))
    uncalibrated = LanguageModels(
        languages, models, mean_bits, variance, is_unproven, common_contexts, all_ngrams
    )
    text_costs = (
        identify_languages(texts.where(~is_single_fold), uncalibrated, out_of_fold=True)
        .groupBy("lang", xxhash64("text"))
        .agg(
            F.max(
                when(col("language.lang") == col("lang"), col("language.bits"))
            ).alias("bits")
        )
        .checkpoint()
    )
    # Round to limit the number of distinct values the median aggregate keeps in memory.
    medians = text_costs.groupBy("lang").agg(median(F.round("bits", 3)).alias("median"))
    held_out_stats = (
        text_costs.join(broadcast(medians), "lang")
        .where(col("bits") <= MISLABELLED_RATIO * col("median"))
        .groupBy("lang")
        .agg(
            count("bits").alias("n"),
            avg("bits").alias("mean"),
            var_pop("bits").alias("variance"),
        )
        .where(col("n") > 0)
    )
    for row in held_out_stats.collect():
        lang_idx = languages.index(row["lang"])
        mean_bits[lang_idx] = round(row["mean"], 6)
        variance[lang_idx] = round(
            (row["n"] * row["variance"] + PRIOR_TEXTS) / (row["n"] + PRIOR_TEXTS), 6
        )
    return uncalibrated._replace(mean_bits=mean_bits, variance=variance)


def identify_languages(
    documents: DataFrame,
    lang_models: LanguageModels,
    false_rejection_rate: float = 0.01,
    out_of_fold: bool = False,
) -> DataFrame:
    """Add a ``language`` struct column with the prediction for each row's full ``text``.

    ``lang`` is the language with the lowest cross-entropy, ``bits`` per symbol; ties are broken by language name.
    ``score``, from 0 to 1, is the language's posterior probability times how typical the cost is for it. ``rejected``
    is set when fewer than ``false_rejection_rate`` of the language's own texts are expected to cost as much.

    Set ``out_of_fold`` if any of the texts were used for training. Each is then scored by models trained on neither
    it nor an exact duplicate. The exception is a language so rare that all its texts fall in one fold: they are scored
    in-sample so that they are not lost, and every prediction of that language is marked ``unproven``.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected. All rows are preserved,
    including duplicates, as are all columns except an existing ``language``. An empty input returns no rows.
    """
    joined, prediction = _build_prediction(
        documents, lang_models, false_rejection_rate, out_of_fold
    )
    return joined.select(documents.drop("language")["*"], prediction.alias("language"))


def filter_known_languages(
    documents: DataFrame,
    lang_models: LanguageModels,
    false_rejection_rate: float = 0.01,
    out_of_fold: bool = False,
) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, with their original columns."""
    joined, prediction = _build_prediction(
        documents, lang_models, false_rejection_rate, out_of_fold
    )
    return joined.where(~prediction["rejected"]).select(documents["*"])


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict the language of every document.

    Returns ``doc_id``, ``held_out`` (excluded from training), ``lang_pred``, ``score``, ``bits_per_symbol``, ``keep``
    (false if rejected) and ``unproven``. Only unproven predictions can come from a model trained on the same text.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        "text",
        "lang",
        (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out"),
    )
    lang_models = train_language_models(documents.where(~col("held_out")))
    return identify_languages(documents, lang_models, out_of_fold=True).select(
        "doc_id",
        "held_out",
        col("language.lang").alias("lang_pred"),
        "language.score",
        col("language.bits").alias("bits_per_symbol"),
        (~col("language.rejected")).alias("keep"),
        "language.unproven",
    )
