"""Test Kneser-Ney models against a reference implementation on synthetic languages, and check held-out accuracy."""

import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cellweave.llm import language
from tests.llm.texts import DOCUMENT_SCHEMA, generate_gibberish, generate_words

SYLLABLES = {
    "aa": "ka to mi ra ne su lo",
    "bb": "ka to ber gen sch ün ei",
    "cc": "да но ли 𐐨𐐩 ста ве",
}
LABELLED_TEXT_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    rows = [
        (lang, " ".join(generate_words(rng, 40, syllables)).title() + ".")
        for lang, syllables in SYLLABLES.items()
        for _ in range(300)
    ]
    return [
        *rows,
        rows[0],
        ("aa", None),
        ("aa", ""),
        ("bb", "123"),
        (None, "unlabelled"),
    ]


@pytest.fixture(scope="module")
def trained(spark, corpus):
    return language.train_language_models(
        spark.createDataFrame(corpus, LABELLED_TEXT_SCHEMA).withColumn(
            "calibrates", lit(1)
        )
    )


@pytest.fixture(scope="module")
def partly_broadcast(spark, corpus):
    return language.train_language_models(
        spark.createDataFrame(corpus, LABELLED_TEXT_SCHEMA), max_grams=2_000
    )


def extract_char_ngrams(text: str | None) -> list[str]:
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def kneser_ney_bits(train_texts: list[str], text: str) -> float:
    counts = {
        4: Counter(
            ngram
            for train_text in train_texts
            for ngram in extract_char_ngrams(train_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / (2**16 - 1)
        order_counts = counts[len(ngram)]
        n1, n2 = (list(order_counts.values()).count(n) or 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = probability(ngram[1:])
        return (
            (
                max(order_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return -np.mean(
        [math.log2(probability(ngram)) for ngram in extract_char_ngrams(text)]
    )


def test_cross_entropy_matches_reference(spark, corpus, trained, monkeypatch):
    monkeypatch.setattr(language, "WINDOW_SYMBOLS", 7)
    texts = [
        "Kato, mira 12 nesulo!",
        "  bergen schün kato",
        "Дано 𐐀𐐩ли",
        "x",
        "quartz 字 jinx",
    ]

    result = language.identify_languages(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(1),
        trained,
    )

    for row in result.collect():
        bits = {
            name: kneser_ney_bits(
                [text for lang, text in corpus if lang == name], row.text
            )
            for name in SYLLABLES
        }
        assert (row.language.lang, row.language.bits) == (
            min(bits, key=bits.get),
            pytest.approx(min(bits.values())),
        )


def test_calibration_uses_texts_from_all_folds(spark):
    rng = random.Random(16)
    texts = spark.createDataFrame(
        [("aa", " ".join(generate_words(rng, 20))) for _ in range(30)],
        LABELLED_TEXT_SCHEMA,
    )
    rows = texts.withColumn(
        "fold", pmod(xxhash64("text"), lit(language.NUM_FOLDS))
    ).collect()

    trained = language.train_language_models(texts)

    bits = [
        kneser_ney_bits(
            [other.text for other in rows if other.fold != row.fold], row.text
        )
        for row in rows
    ]
    variance = (len(bits) * np.var(bits) + language.PRIOR_TEXTS) / (
        len(bits) + language.PRIOR_TEXTS
    )
    assert [*trained.mean_bits, *trained.variance] == pytest.approx(
        [np.mean(bits), variance], abs=1e-5
    )


def test_keeps_known_languages_and_rejects_noise(spark, trained):
    rng = random.Random(9)
    sizes = [*range(8, 60), 100_000]
    known_rows = [
        (lang, " ".join(generate_words(rng, size, syllables)))
        for lang, syllables in SYLLABLES.items()
        for size in sizes
    ]
    noise_rows = [
        ("?", " ".join(generate_words(rng, 50, syllables)))
        for syllables in ("θα πο λι με", "qx zj wv fp yq", "字 文 本")
    ]
    non_alpha_rows = [("und", text) for text in (None, None, "", "12 + ½ …")]
    texts = spark.createDataFrame(
        known_rows + noise_rows + non_alpha_rows, "language string, text string"
    )

    result = (
        language.identify_languages(texts.withColumn("truth", col("language")), trained)
        .drop("text")
        .collect()
    )

    for row in result:
        assert (
            row.language.rejected
            == (row.truth in ("?", "und"))
            == (row.language.score < 0.01)
        )
        assert row.language.lang in (SYLLABLES if row.truth == "?" else [row.truth])
        assert 0 <= row.language.score <= 1
    assert sorted(language.filter_known_languages(texts, trained).collect()) == sorted(
        known_rows
    )


def test_mislabelled_training_texts_are_rejected_without_loosening_threshold(
    spark, tmp_path
):
    rng = random.Random(10)
    clean = [" ".join(generate_words(rng, 120)) for _ in range(400)]
    # Synthetic noise with a distinct alphabet per text, and enough texts to cover every fold.
    alphabets = [
        "".join(chr(0x4E00 + 8 * script + i) for i in range(8)) for script in range(40)
    ]
    noise = [
        generate_gibberish(rng, 200, letters)
        for letters in (string.ascii_lowercase, *alphabets)
    ]
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(clean + noise)]
    spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    predictions = language.language_predictions(spark, str(tmp_path)).collect()

    assert sum(row.keep for row in predictions) == len(clean)
    assert all(
        row.keep == (row.score >= 0.01) == (row.doc_id < len(clean))
        for row in predictions
    )


@pytest.mark.parametrize("out_of_fold", [False, True])
def test_scoring_includes_non_broadcast_ngrams(
    spark, corpus, partly_broadcast, monkeypatch, out_of_fold
):
    monkeypatch.setattr(language, "WINDOW_SYMBOLS", 7)
    texts = [
        corpus[0][1],
        corpus[0][1],
        corpus[300][1],
        corpus[600][1],
        "x",
        "quartz 字 jinx quartz",
    ]
    documents = spark.createDataFrame(
        list(enumerate([*texts, None, ""])), DOCUMENT_SCHEMA
    ).withColumn("bits", lit("mine"))
    fold = pmod(xxhash64("text"), lit(language.NUM_FOLDS))
    corpus_rows = (
        spark.createDataFrame(corpus, LABELLED_TEXT_SCHEMA)
        .withColumn("fold", fold)
        .collect()
    )

    result = language.identify_languages(
        documents.withColumn("fold", fold), partly_broadcast, out_of_fold=out_of_fold
    )

    rows = sorted(result.collect())
    assert result.columns == ["doc_id", "text", "bits", "fold", "language"]
    assert [row.language.lang for row in rows[len(texts) :]] == ["und", "und"]
    for row in rows[: len(texts)]:
        train_rows = [
            doc for doc in corpus_rows if not out_of_fold or doc.fold != row.fold
        ]
        bits = {
            name: kneser_ney_bits(
                [doc.text for doc in train_rows if doc.lang == name], row.text
            )
            for name in SYLLABLES
        }
        assert (row.language.lang, row.language.bits) == (
            min(bits, key=bits.get),
            pytest.approx(min(bits.values())),
        )


def test_broadcast_limit_does_not_affect_calibration_or_filtering(
    spark, corpus, trained, partly_broadcast
):
    documents = spark.createDataFrame(
        [corpus[0], corpus[0], ("aa", "θα πο λι με " * 20), ("aa", None)],
        LABELLED_TEXT_SCHEMA,
    )

    filtered_rows = language.filter_known_languages(
        documents, partly_broadcast, out_of_fold=True
    ).collect()

    np.testing.assert_allclose(partly_broadcast.mean_bits, trained.mean_bits, atol=1e-5)
    np.testing.assert_allclose(partly_broadcast.variance, trained.variance, atol=1e-5)
    assert filtered_rows == [corpus[0]] * 2


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(spark, corpus):
    pruned = language.train_language_models(
        spark.createDataFrame(corpus, LABELLED_TEXT_SCHEMA), max_grams=360
    )

    context = sum(ord(letter) << 16 * position for position, letter in enumerate("kat"))
    continuations = np.arange(1, 2**16, dtype=np.uint64) << np.uint64(48) | np.uint64(
        context
    )
    assert 0 < sum(len(model.grams) for model in pruned.models) <= 360
    np.testing.assert_allclose(
        language.compute_ngram_probabilities(pruned.models, continuations).sum(axis=1),
        1,
    )


def test_empty_model_rejects_only_texts_without_letters(spark):
    trained = language.train_language_models(
        spark.createDataFrame([], LABELLED_TEXT_SCHEMA)
    )

    result = language.identify_languages(
        spark.createDataFrame([(1, "kato"), (2, None)], DOCUMENT_SCHEMA), trained
    ).collect()

    assert [(row.language.lang, row.language.rejected) for row in result] == [
        ("und", False),
        ("und", True),
    ]
    assert (
        language.identify_languages(
            spark.createDataFrame([], DOCUMENT_SCHEMA), trained
        ).collect()
        == []
    )


def test_single_document_language_is_kept_and_flagged_unproven(spark):
    rng = random.Random(15)
    rows = [("aa", " ".join(generate_words(rng, 120))) for _ in range(100)]
    # Using one text for two labels produces identical models, so the tie is broken alphabetically.
    rare_text = " ".join(generate_words(rng, 120, "да но ли ста ве"))
    documents = spark.createDataFrame(
        [*rows, ("zz", rare_text), ("yy", rare_text)], LABELLED_TEXT_SCHEMA
    )

    result = language.identify_languages(
        documents, language.train_language_models(documents), out_of_fold=True
    )

    predictions = result.select(
        "lang", "language.lang", "language.rejected", "language.unproven"
    ).collect()
    assert set(predictions) == {
        ("aa", "aa", False, False),
        ("zz", "yy", False, True),
        ("yy", "yy", False, True),
    }


def test_empty_input_returns_no_predictions(spark, tmp_path):
    spark.createDataFrame([], f"{DOCUMENT_SCHEMA}, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert language.language_predictions(spark, str(tmp_path)).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"

    predictions = language.language_predictions(spark, data_dir).toPandas()

    assert predictions["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions["doc_id"]
    ]
    held_out = predictions[predictions["held_out"]].merge(
        pd.read_parquet(f"{data_dir}/documents.parquet")
    )
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98
    assert held_out["keep"].mean() >= 0.99
