import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import VOCABULARY, create_corpus_df, write_corpus
from tests.support import assert_rows_equal, settings
from tillwise.llm import count_filter, queries
from tillwise.llm.count_filter import (
    REPRESENTATIVE_COUNTS,
    build_slice_bits,
    probe_slice,
    quantise_counts,
)
from tillwise.llm.language_model import fit_language_model


def tokenize(text):
    return [*(word.encode().lower() for word in brute_force.words(text)), "end"]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def reference_unigram_scores(docs):
    counts = Counter(
        token
        for doc_id, text in docs
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    n = counts.total()
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.5) / (n + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), n, score


def reference_ngram_scores(train_docs, docs, weights):
    """Score documents with the n-gram model, using a dictionary instead of the approximate count filter."""

    def ngrams(text, n):
        return brute_force.windows(["start"] * (n - 1) + tokenize(text), n)

    def representative_count(count):
        return REPRESENTATIVE_COUNTS[quantise_counts(count)]

    orders = range(1, len(weights) + 2)
    counts = Counter(
        ngram for _, text in train_docs for n in orders for ngram in ngrams(text, n)
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    total = context_counts[()] + 0.5 * (1 + sum(len(ngram) == 1 for ngram in counts))
    for doc_id, text in docs:
        score = 0.0
        for unigram, *higher_order_ngrams in zip(*(ngrams(text, n) for n in orders)):
            prob = (representative_count(counts[unigram]) + 0.5) / total
            for ngram, level_weights in zip(higher_order_ngrams, weights):
                if context_count := context_counts[ngram[:-1]]:
                    prob += level_weights[quantise_counts(context_count)] * (
                        representative_count(counts[ngram])
                        / representative_count(context_count)
                        - prob
                    )
            score += math.log10(prob)
        yield doc_id, score


def test_count_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(3)
    inserted_keys, absent_keys = rng.integers(0, 2**64, (2, 100_000), np.uint64)
    counts = rng.zipf(1.8, len(inserted_keys))
    bits = build_slice_bits(inserted_keys, quantise_counts(counts))
    overcount = probe_slice(bits, inserted_keys).astype(int) - quantise_counts(counts)
    assert (
        overcount.min() == 0
        and (overcount > 0).mean() < 0.015
        and (probe_slice(bits, absent_keys) > 0).mean() < 0.015
    )
    assert np.abs(
        np.log(REPRESENTATIVE_COUNTS[quantise_counts(counts)] / counts)
    ).max() < math.log(1.23)


def test_matches_reference_on_sample_data(spark, sample_dir, sample_docs):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_rows_equal([row[:-1] for row in rows], reference_unigram_scores(sample_docs))
    assert (
        0
        > sum(row.score for row in rows if row.held_out)
        > sum(row.base_score for row in rows if row.held_out)
    )


def test_matches_reference_on_edge_cases(spark, odd_docs, tmp_path):
    docs = [*odd_docs, (7001, "The THE the É é end İ")]
    rows = queries.language_model_scores(spark, write_corpus(tmp_path, docs)).collect()
    assert_rows_equal([row[:-1] for row in rows], reference_unigram_scores(docs))
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("order", [1, 4])
def test_filter_without_false_positives_matches_reference_scores(
    spark, odd_docs, monkeypatch, order
):
    monkeypatch.setattr(count_filter, "BITS_PER_ENTRY", 2000)
    docs = [doc for doc in odd_docs if len(doc[1] or "") < 5000]
    model = fit_language_model(create_corpus_df(spark, docs[::2]), order)
    actual_df = model.score(create_corpus_df(spark, docs)).select("doc_id", "score")
    assert_rows_equal(actual_df, reference_ngram_scores(docs[::2], docs, model.weights))


def test_partitioned_model_matches_broadcast_model(spark, odd_docs, monkeypatch):
    broadcast_model = fit_language_model(create_corpus_df(spark, odd_docs[::2]))
    expected = broadcast_model.score(create_corpus_df(spark, odd_docs)).collect()
    monkeypatch.setattr(count_filter, "BLOCK_BYTES", 50_000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        partitioned_model = fit_language_model(
            create_corpus_df(spark, odd_docs[::2], 2),
            most_broadcast_bytes=0,
            most_broadcast_words=50,
        )
        assert_rows_equal(
            partitioned_model.score(create_corpus_df(spark, odd_docs, 2)), expected
        )
    assert (
        broadcast_model.counts.is_broadcast
        and not partitioned_model.counts.is_broadcast
    )


def test_model_learns_word_order(spark):
    rng = random.Random(4)
    transitions = {word: rng.sample(VOCABULARY[:200], 4) for word in VOCABULARY[:200]}

    def sample_markov_chain():
        words = ["the"]
        while len(words) < 100:
            words.append(rng.choice(transitions[words[-1]]))
        return words

    model = fit_language_model(
        create_corpus_df(
            spark, [(doc_id, " ".join(sample_markov_chain())) for doc_id in range(300)]
        )
    )
    ordered_words = sample_markov_chain()
    scored_df = model.score(
        create_corpus_df(
            spark,
            [
                (1, " ".join(ordered_words)),
                (2, " ".join(rng.sample(ordered_words, 100))),
            ],
        )
    )
    ordered, shuffled = scored_df.orderBy("doc_id").collect()
    assert (
        ordered.base_score == pytest.approx(shuffled.base_score)
        and shuffled.score < shuffled.base_score
    )
    # Perplexity is just above 4: each word has four possible successors, and the end token is unpredictable.
    assert 4 < 10 ** (-ordered.score / ordered.n_tokens) < 5


def test_handles_empty_training_set_and_empty_input(spark):
    model = fit_language_model(create_corpus_df(spark, []))
    assert_rows_equal(
        model.score(create_corpus_df(spark, [(1, "some words")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert model.score(create_corpus_df(spark, [])).isEmpty()
