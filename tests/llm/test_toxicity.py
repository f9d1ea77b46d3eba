"""Test positive-unlabelled learning against a dense reference fit on synthetic insults, and check held-out accuracy."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, lit

from cellweave.llm import toxicity
from tests.llm.texts import DOCUMENT_SCHEMA, generate_words, tokenize_words

INSULTS = ["grobnik", "grobniks", "zlurp", "vexwart", "fneb"]


def generate_toxic_text(rng: random.Random, insult_ratio: float) -> str:
    words = generate_words(rng, rng.randint(40, 300))
    words += rng.choices(INSULTS, k=round(insult_ratio * len(words)))
    return " ".join(rng.sample(words, len(words)))


def reference_term_densities(text: str | None) -> dict:
    """Return the smoothed frequency per 100 words of each word (str key) and stem (bytes key) in a text."""
    term_counts, n_words = Counter(), 0
    for word in tokenize_words(text):
        n_bytes = len(word.encode())
        is_unsegmented = n_bytes > 24 or ord(word[0]) >= 0x800
        n_words += 1 + is_unsegmented * (n_bytes // 6)
        term_counts[word] += 1
        for i in range(n_bytes <= 4, len(word) if is_unsegmented else 1):
            width = 6 if ord(word[i]) >= 0x800 else 4
            suffix = word[i:].encode()
            term_counts.update([suffix[:width]] * (len(suffix) >= width))
    return {term: 100 * count / (n_words + 100) for term, count in term_counts.items()}


def reference_scores(
    texts: list, is_training: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> np.ndarray:
    densities = pd.DataFrame(map(reference_term_densities, texts)).fillna(0).to_numpy()
    densities = densities[:, (densities[is_confirmed] > 0).sum(axis=0) > 1]
    observed = (densities[is_confirmed] > 0).sum(axis=0)
    expected = (densities[is_training] > 0).mean(axis=0) * is_confirmed.sum()
    log_likelihood_ratio = observed * np.log(observed / expected) - observed + expected
    is_selected = (observed >= 1.5 * expected) & (log_likelihood_ratio >= 4)
    features = np.column_stack([densities[:, is_selected], np.ones(len(densities))])
    weights = np.append(
        log_likelihood_ratio[is_selected] / log_likelihood_ratio[is_selected].max(),
        math.log(prior / (1 - prior)),
    )

    first_moment = second_moment = 0
    for step in range(1, 401):
        scores = 1 / (1 + np.exp(-features @ weights))
        score_grads = features * (scores * (1 - scores))[:, None]
        toxic_grad = prior * score_grads[is_confirmed].mean(axis=0)
        clean_grad = score_grads[is_training].mean(axis=0) - toxic_grad
        is_overfitted = scores[is_training].mean() < prior * scores[is_confirmed].mean()
        gradient = -clean_grad if is_overfitted else clean_grad - toxic_grad
        gradient += 1e-4 * prior * np.append(weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-3 * prior)
        )
        weights -= 0.1 * (1 - step / 401) * direction
        weights[:-1] = weights[:-1].clip(0)
    return 1 / (1 + np.exp(-features @ weights))


@pytest.mark.parametrize("sieve_bytes", [2, toxicity.SIEVE_BYTES])
def test_scores_match_dense_reference(spark, tmp_path, monkeypatch, sieve_bytes):
    monkeypatch.setattr(toxicity, "SIEVE_BYTES", sieve_bytes)
    rng = random.Random(8)
    texts = [
        generate_toxic_text(rng, rng.uniform(0, 0.06 if i % 4 == 0 else 0.008))
        for i in range(240)
    ]
    texts = [
        text.replace(" ", "") if i % 9 == 0 else text for i, text in enumerate(texts)
    ]
    texts += [None, "", "?!", "山川草木 “zlurp” 😀", texts[4]]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)]
    spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(
        [*labels, (200, None)], "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    is_training = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 != 2 for doc_id in range(len(texts))]
    )
    is_confirmed = is_training & np.isin(
        range(len(texts)), [doc_id for doc_id, toxic in labels if toxic]
    )
    prior = (is_confirmed.sum() - math.sqrt(is_confirmed.sum())) / is_training[
        : len(labels)
    ].sum()

    result = (
        toxicity.toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )

    expected = reference_scores(texts, is_training, is_confirmed, prior)
    assert result["held_out"].tolist() == (~is_training).tolist()
    np.testing.assert_allclose(result["score"], expected, atol=1e-3)
    assert result["predicted"].tolist() == (expected >= 0.3).tolist()
    assert 0.1 < result["predicted"].mean() < 0.3


def test_learns_insults_in_script_without_spaces(spark):
    rng = random.Random(9)
    characters = [chr(0x4E00 + i) for i in range(300)]
    insults = ["".join(rng.sample(characters, 2)) for _ in range(5)]

    def generate_cjk_text(n_insults: int) -> str:
        tokens = rng.choices(characters, k=200) + rng.choices(insults, k=n_insults)
        return "".join(rng.sample(tokens, len(tokens)))

    documents = spark.createDataFrame(
        [(doc_id, generate_cjk_text(8 * (doc_id % 5 == 0))) for doc_id in range(600)],
        DOCUMENT_SCHEMA,
    )
    train_df = documents.where(col("doc_id") < 400)

    model = toxicity.train_toxicity_model(
        train_df, train_df.where(col("doc_id") % 10 == 0), prior=0.19
    )

    scores = toxicity.score_toxicity(
        documents.where(col("doc_id") >= 400), model
    ).toPandas()
    assert ((scores["toxicity"] >= 0.3) == (scores["doc_id"] % 5 == 0)).mean() >= 0.98


def test_sample_respects_row_and_byte_limits_and_skips_oversized_groups(spark):
    rows = [
        (0, 500),
        *[(1, 1)] * 6,
        (2, None),
        (3, 40),
        (3, 40),
        (4, 20),
        (5, 1),
        (6, 1),
    ]
    df = spark.createDataFrame(rows, "draw long, size long")

    def get_sampled_keys(max_rows: int, max_bytes: int) -> list[int]:
        return sorted(
            row.draw
            for row in toxicity._take_bounded_sample(
                df, col("size"), max_rows, max_bytes
            ).collect()
        )

    assert get_sampled_keys(5, 100) == [2, 3, 3, 4]
    assert get_sampled_keys(5, 499) == [2, 3, 3, 4, 5]
    assert get_sampled_keys(99, 999) == [key for key, _ in rows]


@pytest.mark.parametrize("rows", [[], [(1, "ka to"), (2, None)]])
def test_predicts_non_toxic_without_labels(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    assert [
        row.predicted
        for row in toxicity.toxicity_scores(spark, str(tmp_path)).collect()
    ] == [0] * len(rows)


def test_detects_unlabelled_toxic_texts(spark):
    rng = random.Random(4)
    # Every fifth text is toxic, and only a third of those are labelled positive. Some clean texts contain an insult.
    rows = [
        (doc_id, generate_toxic_text(rng, 0.08 if doc_id % 5 == 0 else 0.002))
        for doc_id in range(1_500)
    ]
    documents = spark.createDataFrame(
        [*rows, (None, "no id"), (-1, None), rows[0]], DOCUMENT_SCHEMA
    )
    confirmed_ids = spark.createDataFrame(
        [(doc_id,) for doc_id in (None, 0, 10**6, *range(0, 1_000, 15))], "doc_id long"
    )
    train_df = documents.where(coalesce("doc_id", lit(0)) < 1_000).withColumn(
        "draw", lit("x")
    )

    model = toxicity.train_toxicity_model(
        train_df, confirmed_ids, prior=0.19, max_toxic=60, max_unlabelled=800
    )

    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " ".join(generate_words(rng, 200_000))),
        (-4, "ka " * 100_000 + "ZLURP! " * 20_000),
    ]
    test_df = spark.createDataFrame(
        [*rows[1_000:], *edge_cases, edge_cases[0]], DOCUMENT_SCHEMA
    ).withColumn("toxicity", lit("x"))
    scores = (
        toxicity.score_toxicity(test_df, model)
        .drop("text")
        .toPandas()
        .set_index("doc_id")["toxicity"]
    )
    held_out = scores[scores.index >= 0]
    assert ((held_out >= 0.3) == (held_out.index % 5 == 0)).mean() >= 0.98
    assert scores[-1].tolist() == [scores[-2]] * 2
    assert 0 <= scores[-2] <= scores[-3] < 0.3 < scores[-4] <= 1


def test_detects_rare_insult_despite_many_higher_ranked_terms(spark):
    rng = random.Random(5)
    common_insults = [f"zl{i}" for i in range(200_001)]
    toxic = [" ".join(common_insults)] * 4 + [
        " ".join(generate_words(rng, 50) + ["vexwart"] * 8) for _ in range(3)
    ]
    clean = [" ".join(generate_words(rng, 50)) for _ in range(693)]
    documents = spark.createDataFrame(list(enumerate(toxic + clean)), DOCUMENT_SCHEMA)

    model = toxicity.train_toxicity_model(
        documents, documents.where(col("doc_id") < len(toxic)), prior=0.01
    )

    text = " ".join(generate_words(rng, 50))
    test_df = spark.createDataFrame(
        [(1, text), (2, text + " vexwart" * 8)], DOCUMENT_SCHEMA
    )
    clean_score, toxic_score = (
        row.toxicity for row in toxicity.score_toxicity(test_df, model).collect()
    )
    assert clean_score < 0.3 < toxic_score
    assert len(model.terms) > len(common_insults)


def test_risk_on_clean_texts_stays_non_negative():
    # Each text has a unique term, so an unconstrained fit would classify exactly the labelled positives as toxic.
    toxic = toxicity.TermDensityMatrix(
        20, np.arange(20), np.arange(20), np.full(20, 5.0)
    )
    unlabelled = toxicity.TermDensityMatrix(
        100, np.arange(100), np.arange(20, 120), np.full(100, 5.0)
    )

    weights = toxicity.fit_non_negative_risk(toxic, unlabelled, 0.4, np.zeros(121))

    toxic_scores, unlabelled_scores = (
        1 / (1 + np.exp(-matrix.logits(weights[:-1], weights[-1])))
        for matrix in (toxic, unlabelled)
    )
    assert unlabelled_scores.mean() - 0.4 * toxic_scores.mean() > -0.01


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "ka to"), (3, "ka to")]])
def test_scores_default_to_prior_without_informative_terms(spark, rows):
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)

    model = toxicity.train_toxicity_model(documents, documents, prior=0.1)

    scores = [
        row.toxicity for row in toxicity.score_toxicity(documents, model).collect()
    ]
    assert scores == pytest.approx([0.1] * len(rows))


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"

    scores = toxicity.toxicity_scores(spark, data_dir).toPandas()

    held_out = scores[scores["held_out"]].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    true_positives = (held_out["predicted"] & held_out["toxic"]).sum()
    assert true_positives >= 0.9 * held_out["toxic"].sum()
    assert true_positives >= 0.9 * held_out["predicted"].sum()
