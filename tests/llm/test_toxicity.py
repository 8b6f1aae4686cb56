"""Toxicity scoring tests. The insults are synthetic test data and target no one."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_same_rows,
    create_corpus_df,
    generate_text,
)
from tillwise.llm import label_model, queries, toxicity
from tillwise.llm.label_model import fit_label_model
from tillwise.llm.toxicity import fit_toxicity
from tillwise.llm.voters import MiningLimits, mine_toxic_terms, extract_terms


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.75 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))

    flipped_labels = [
        1 - toxic if is_held_out(doc_id) else toxic for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)).collect(), rows)


def test_classifier_learns_out_of_lexicon_term_without_labels(spark, odd_docs):
    rng = random.Random(12)
    insults = ["idiot", "pathetic", "scum", "zorgle"]
    texts = [
        f"{generate_text(rng, 30)} {' '.join(rng.sample(insults, 3 * (n % 5 == 0)))}"
        for n in range(600)
    ]
    model = fit_toxicity(create_corpus_df(spark, [*enumerate(texts), *odd_docs]))
    assert sum(model.weights.get(term, 0) for term in extract_terms("zorgle")) > 1

    toxic_suffix_doc = (1, f"{generate_text(rng, 50_000)} Pathetic, IDIOT scum!")
    rows = model.score(create_corpus_df(spark, [*odd_docs, toxic_suffix_doc])).collect()
    assert len(rows) == len(odd_docs) + 1 and all(0 <= row.score <= 1 for row in rows)
    assert [row.text for row in rows if row.score > 0.5] == [toxic_suffix_doc[1]]
    assert_extra_columns_preserved(rows)


def test_learns_lexicon_from_noisy_labels(spark):
    rng = random.Random(13)
    docs = [
        (n, f"{generate_text(rng, 30)} {'grumbix' * (n % 4 == 0)}") for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(100)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, ["doc_id", "toxic"])
    model = fit_toxicity(create_corpus_df(spark, [*docs, (4, "another text")]), labels)
    toxic_df = model.score(create_corpus_df(spark, docs[100:])).filter("score >= 0.7")
    assert sorted(row.doc_id for row in toxic_df.collect()) == list(range(100, 200, 4))


def test_texts_dominated_by_shared_footer_keep_their_own_labels(spark):
    rng = random.Random(14)
    footer = generate_text(rng, 400)
    docs = [
        (n, f"{generate_text(rng, 12)} {'grumbix' * (n % 10 == 0)}\n{footer}")
        for n in range(600)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 10 == 0)) for n in range(400)], ["doc_id", "toxic"]
    )
    toxic_df = (
        fit_toxicity(create_corpus_df(spark, docs), labels_df)
        .score(create_corpus_df(spark, docs[400:]))
        .filter("score >= 0.7")
    )
    assert sorted(row.doc_id for row in toxic_df.collect()) == list(range(400, 600, 10))


def test_label_model_recovers_accuracies_and_downweights_correlated_votes():
    rng = np.random.default_rng(2)
    true_labels = rng.random(100_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.01, 0.05, 0.03, 0.15, 0.15], [0.8, 0.6, 0.7, 0.5, 0.4, 0.4]]
    )
    votes = (
        rng.random((len(true_labels), 6)) < vote_rates[true_labels.astype(int)]
    ).astype(int)
    votes[:, 5] = np.where(
        rng.random(len(true_labels)) < 0.95, votes[:, 4], votes[:, 5]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[column == 1].mean() for column in votes.T], abs=0.05
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05


def test_label_model_warns_when_not_converged(monkeypatch, caplog):
    monkeypatch.setattr(label_model, "MAX_ROUNDS", 1)
    fit_label_model(
        np.array([[0, 0], [0, 1], [1, 1]]), np.array([90, 6, 4]), np.full(3, np.nan)
    )
    assert "still moved after 1 rounds" in caplog.text


def test_term_mining_limits_are_logged_and_can_be_disabled(spark, caplog):
    words = [f"z{letter}" for letter in "abcdef"]
    examples_df = spark.range(5).selectExpr(
        "id AS example", f"'{' '.join(words)}' AS text", "1 AS weight", "1d AS toxic"
    )
    assert (
        mine_toxic_terms(examples_df, MiningLimits(None, None)) == words
        and "telling terms" not in caplog.text
    )
    assert (
        mine_toxic_terms(examples_df, MiningLimits(max_terms=3)) == words[:3]
        and "3 of 4 telling terms" in caplog.text
    )


def test_classifier_satisfies_elastic_net_optimality_conditions(monkeypatch):
    monkeypatch.setattr(toxicity, "CONVERGED_WITHIN", 1e-9)
    rng = np.random.default_rng(3)
    features = rng.random((200, 6)) < 0.3
    counts = rng.integers(1, 4, 200).astype(float)
    positives = counts / (1 + np.exp(1 - features @ [3, -2, 1, 0, 0, 0]))
    intercept, *weights = toxicity.fit_logistic(
        [np.flatnonzero(column) for column in features.T], counts, positives
    )

    weights = np.array(weights)
    residuals = counts / (1 + np.exp(-intercept - features @ weights)) - positives
    gradient = residuals @ features + toxicity.RIDGE * weights
    is_active = weights != 0
    assert is_active[:3].all() and gradient[is_active] == pytest.approx(
        -toxicity.LASSO * np.sign(weights[is_active]), abs=1e-6
    )
    assert (np.abs(gradient[~is_active]) <= toxicity.LASSO).all()
