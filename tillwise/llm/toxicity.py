"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. Lexicon and regex labeling functions (LFs) vote on every document. Known labels, if any, add mined lexicons.
2. A generative label model estimates the LFs' accuracies and correlations from the votes on all documents.
3. Its posterior labels train a logistic regression on words and stems, which is the only model used for scoring.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tillwise.llm.corpus import text_or_empty
from tillwise.llm.hashing import random_odd_integers, shingle_hashes
from tillwise.llm.label_model import LabelModel, fit_label_model, sigmoid
from tillwise.llm.voters import (
    SEED_LABELING_FUNCTIONS,
    MiningLimits,
    LabelingFunction,
    mine_labeling_functions,
    mine_toxic_terms,
    extract_terms,
    compute_vote_bitmask,
)
from tillwise.llm.workspace import Workspace

log = logging.getLogger(__name__)

MAX_EXAMPLES = 20_000
# Vote pattern counts are collected to the driver. With the five mined LFs, this caps the patterns at about a million.
MAX_LABELING_FUNCTIONS = 15
# The classifier's elastic net penalties: on the L1 norm of the weights, and on half their squared L2 norm.
LASSO, RIDGE = 0.2, 0.02
CONVERGED_WITHIN = 0.01
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labeling functions and label model used to train it."""

    intercept: float
    weights: dict[str, float]
    voters: Sequence[LabelingFunction]
    label_model: LabelModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column between 0 and 1, computed from the full text only.

        Null or empty texts score the same as a text with no weighted terms, and duplicate rows get equal scores.
        An existing `score` column is replaced and all others are kept. Empty input gives empty output.
        """
        intercept, weights = self.intercept, self.weights

        @arrow_udf("double")
        def classify(texts: pa.Array) -> pa.Array:
            doc_terms = (
                sorted(extract_terms(text.as_py()).intersection(weights))
                for text in texts
            )
            return pa.array(
                sigmoid(
                    intercept
                    + np.array(
                        [sum(map(weights.get, terms), 0.0) for terms in doc_terms]
                    )
                )
            )

        return docs.withColumn("score", classify(_valid_utf8_text()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] = SEED_LABELING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
    mining_limits: MiningLimits = MiningLimits(),
) -> ToxicityModel:
    """Train a classifier from the votes of `lfs` on `docs`, and from optional `labels` (`doc_id`, `toxic` 0 or 1).

    The label model is fitted on all documents. Lexicons and the classifier are fitted on a hash-based sample: at most
    `max_examples` labelled documents, and about as many others. Examples are deduplicated by text and label.
    Near-duplicates are kept but downweighted: n of them with the same label have a total weight of 1 + ln(n).
    `mining_limits` caps the terms that the sample adds to the lexicons and to the classifier's vocabulary.

    Labels are ignored if their id or value is null, or if their id matches no text or several distinct texts.
    Conflicting labels for an id resolve to toxic. Without any toxic label or vote, every score is near 0.
    """
    if len(lfs) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELING_FUNCTIONS} voters can be given: {len(lfs)}"
        )
    with Workspace(docs.sparkSession) as workspace:
        rows = _with_labels(docs, labels, max_examples, workspace)
        examples = workspace.store(
            _with_example_weights(
                workspace.store(_sample_examples(rows, docs.count(), max_examples))
            )
        )
        lfs = [
            *lfs,
            *mine_labeling_functions(
                examples.filter("toxic IS NOT NULL"), mining_limits
            ),
        ]
        votes = compute_vote_bitmask(col("text"), lfs)
        patterns = rows.groupBy(votes.alias("votes"), "toxic").count().toArrow()
        patterns = patterns.sort_by([("votes", "ascending"), ("toxic", "ascending")])
        label_model = fit_label_model(
            _unpack_votes(patterns["votes"], len(lfs)),
            patterns["count"].to_numpy(),
            patterns["toxic"].to_numpy(),
        )

        @arrow_udf("double")
        def compute_posterior(bits: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(_unpack_votes(bits, len(lfs))))

        examples = workspace.store(
            examples.withColumn("toxic", coalesce("toxic", compute_posterior(votes)))
        )
        vocabulary = sorted(
            set(mine_toxic_terms(examples, mining_limits)).union(
                *(lf.terms for lf in lfs)
            )
        )
        intercept, weights = _fit_classifier(examples, vocabulary)
    return ToxicityModel(intercept, weights, lfs, label_model)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _with_labels(
    docs: DataFrame, labels: DataFrame | None, max_examples: int, workspace: Workspace
) -> DataFrame:
    rows = docs.select("doc_id", _valid_utf8_text().alias("text"))
    if labels is None:
        return rows.withColumn("toxic", lit(None).cast("double"))
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("double").alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    # Drop labels whose id has several distinct texts, as it is ambiguous which text they apply to.
    texts = rows.join(broadcast(sampled_labels), "doc_id").groupBy("doc_id", "toxic")
    unambiguous = texts.agg(
        (F.min(xxhash64("text")) == F.max(xxhash64("text"))).alias("clear")
    ).filter("clear")
    return rows.join(
        broadcast(workspace.store(unambiguous.drop("clear"))), "doc_id", "left"
    )


def _sample_examples(rows: DataFrame, row_count: int, max_examples: int) -> DataFrame:
    """Sample distinct (text, label) pairs. Near-duplicates with the same label usually share a MinHash `family`."""
    hash_weights = random_odd_integers(5)

    @arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_hashes(text.as_py(), hash_weights)[0] for text in texts],
            pa.int64(),
        )

    is_sampled = pmod(xxhash64("text"), max(row_count, 1)) < max_examples
    sample = rows.filter(col("toxic").isNotNull() | is_sampled)
    cluster_key = xxhash64(compute_minhash(col("text").cast("binary")), "toxic")
    examples = sample.select("text", "toxic").distinct()
    return examples.withColumns(
        {"example": xxhash64("text", "toxic"), "family": cluster_key}
    )


def _with_example_weights(examples: DataFrame) -> DataFrame:
    """Add each example's `weight` as a decimal, so that sums do not depend on row order."""
    weight = expr("CAST((1 + ln(count(*))) / count(*) AS decimal(12, 9)) AS weight")
    return examples.join(
        broadcast(examples.groupBy("family").agg(weight)), "family"
    ).drop("family")


def _unpack_votes(bits: pa.Array, num_lfs: int) -> np.ndarray:
    return (bits.to_numpy()[:, None] >> np.arange(num_lfs)) & 1


def _fit_classifier(
    examples: DataFrame, vocabulary: list[str]
) -> tuple[float, dict[str, float]]:
    """Sum the example weights per feature set in Spark, then fit the regression to those sums on the driver."""
    term_to_index = {term: index for index, term in enumerate(vocabulary)}

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        doc_terms = (
            extract_terms(text.as_py()).intersection(term_to_index) for text in texts
        )
        return pa.array(
            [sorted(map(term_to_index.get, terms)) for terms in doc_terms],
            pa.list_(pa.int32()),
        )

    sums = expr("double(sum(weight))"), expr(
        "double(sum(CAST(weight * toxic AS decimal(12, 9))))"
    )
    groups = sorted(examples.groupBy(extract_features("text")).agg(*sums).collect())
    rows_by_feature = [[] for _ in vocabulary]
    for group_index, (features, _, _) in enumerate(groups):
        for feature in features:
            rows_by_feature[feature].append(group_index)
    counts, positives = (
        np.array([group[column] for group in groups], float) for column in (1, 2)
    )
    intercept, *weights = fit_logistic(
        [np.array(rows, int) for rows in rows_by_feature], counts, positives
    )
    return intercept, {
        term: weight for term, weight in zip(vocabulary, weights) if weight
    }


def fit_logistic(
    rows_by_feature: list[np.ndarray], counts: np.ndarray, positives: np.ndarray
) -> list[float]:
    """Fit an elastic net logistic regression on binary features by coordinate descent; return intercept and weights.

    `rows_by_feature[feature]` lists the rows where the feature is 1. Each row represents `counts` examples, of which
    `positives` are positive. A prior with the weight of one example keeps the intercept finite.
    """
    rows_by_feature = [np.arange(len(counts) + 1), *rows_by_feature]
    counts = np.append(counts, 1.0)
    positives = np.append(positives, 0.01)
    weights = [0.0] * len(rows_by_feature)
    log_odds = np.zeros(len(counts))
    for _ in range(MAX_ITERATIONS):
        max_step = 0.0
        for feature, rows in enumerate(rows_by_feature):
            lasso, ridge = (LASSO, RIDGE) if feature else (0.0, 1e-9)
            probabilities = sigmoid(log_odds[rows])
            gradient = (counts[rows] * probabilities - positives[rows]).sum()
            hessian = counts[rows] @ (probabilities * (1 - probabilities))
            linear_term = hessian * weights[feature] - gradient
            target_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - lasso, 0.0)
                / (hessian + ridge)
            )
            step = float(min(max(target_weight - weights[feature], -1.0), 1.0))
            weights[feature] += step
            log_odds[rows] += step
            max_step = max(max_step, abs(step))
        if max_step < CONVERGED_WITHIN:
            break
    else:
        log.warning(
            "the classifier's weights still moved after %d sweeps", MAX_ITERATIONS
        )
    return weights
