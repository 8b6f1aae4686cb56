import hashlib
import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_same_rows,
    create_corpus_df,
)
from tests.support import settings
from tests.test_plans import LARGE_INPUT_CONF, count_shuffled_rows
from tillwise.llm import queries
from tillwise.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    _with_doc_id_bounds,
    remove_repeated_passages,
)
from tillwise.llm.workspace import Workspace


def assert_matches_reference(spark, docs, window):
    rows = remove_repeated_passages(create_corpus_df(spark, docs), window).collect()
    expected = [
        (
            doc_id,
            text is None,
            len(brute_force.words(text)) - len(retained_words),
            *retained_words,
        )
        for (doc_id, text), retained_words in zip(
            docs, brute_force.remove_repeated_spans(docs, window)
        )
    ]
    assert_same_rows(
        (
            (r.doc_id, r.text is None, r.n_removed, *brute_force.words(r.text))
            for r in rows
        ),
        expected,
    )
    assert any(row.n_removed for row in rows)
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("window", [1, 12, 50, 120])
def test_edge_case_documents_match_reference(spark, odd_docs, window):
    duplicate_id_docs = [(odd_docs[0][0], text) for _, text in odd_docs[10:14]]
    assert_matches_reference(spark, odd_docs + duplicate_id_docs, window)


def test_finds_window_length_match_at_every_alignment(spark):
    docs = []
    for first_offset in range(31):
        for second_offset in range(31):
            for length in (49, 50):
                passage = [
                    f"{first_offset}-{second_offset}-{length}-{n}"
                    for n in range(length)
                ]
                for offset in (first_offset, second_offset):
                    docs.append(
                        (len(docs), " ".join([f"lead{len(docs)}"] * offset + passage))
                    )
    assert_matches_reference(spark, docs, 50)


def test_overlapping_matches_with_many_documents(spark):
    rng = random.Random(4)
    docs = [
        (doc_id, " ".join(rng.choices("ab", [19, 1], k=rng.randint(30, 160))))
        for doc_id in range(150)
    ]
    assert_matches_reference(spark, docs, 50)


def test_anchors_and_windows_are_shuffled_once(spark, monkeypatch):
    shuffled_counts = []
    ngram_counts = []
    original_store = Workspace.store

    def store_spy(workspace, df):
        shuffled_counts.append(count_shuffled_rows(df))
        stored_df = original_store(workspace, df)
        ngram_counts.append(stored_df.count() if "position" in df.columns else 0)
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_spy)
    docs = [
        (doc_id, " ".join(f"{doc_id % 99}-{n}" for n in range(500)))
        for doc_id in range(100)
    ]
    with settings(spark, LARGE_INPUT_CONF):
        assert_matches_reference(spark, docs, 50)
    assert sum(shuffled_counts) < 1.2 * sum(ngram_counts)


def test_skewed_ngram_is_distributed_across_tasks(spark):
    ngrams_df = spark.range(30_000).selectExpr(
        "id AS order", "0 AS position", "if(id < 10000, 0, id) AS hash"
    )
    with settings(spark, LARGE_INPUT_CONF), Workspace(spark) as workspace:
        bounds_df = _with_doc_id_bounds(workspace.store(ngrams_df), ["hash"], workspace)
        rows = bounds_df.selectExpr(
            "first_holder", "last_holder", "spark_partition_id() AS task"
        ).collect()
    assert max(Counter(row.task for row in rows).values()) < 2000
    assert_same_rows(
        (row[:2] for row in rows),
        [(0, 9999)] * 10_000 + [(n, n) for n in range(10_000, 30_000)],
    )


def test_skewed_ngrams_with_null_and_duplicate_rows(spark):
    shared_text = " ".join(["la", "di"] * 200)
    docs = [(doc_id, f"verse{doc_id} {shared_text}") for doc_id in range(200)]
    repeated_docs = [
        docs[0],
        docs[7],
        (0, f"{shared_text} again"),
        (202, "alone " * 30_000),
    ]
    null_or_empty_docs = [(None, shared_text), (None, None), (200, None), (201, "")]
    assert_matches_reference(spark, docs + repeated_docs + null_or_empty_docs, 50)


def test_empty_input_returns_empty_result(spark):
    assert (
        remove_repeated_passages(create_corpus_df(spark, [(1, "a")]).limit(0)).collect()
        == []
    )


def test_preserves_whitespace_outside_removed_span(spark):
    deduplicated_df = remove_repeated_passages(
        create_corpus_df(spark, [(1, "a b c"), (2, " x\n\na\tb  c\ny  z ")]), window=3
    )
    row = deduplicated_df.filter("doc_id = 2").first()
    assert (row.text, row.n_words, row.removed_spans) == (" x\n\ny  z ", 6, [(1, 4)])


def test_sample_matches_reference(spark, sample_dir, sample_docs):
    expected = []
    for (doc_id, text), retained_words in zip(
        sample_docs, brute_force.remove_repeated_spans(sample_docs, 50)
    ):
        n_words = len(brute_force.words(text))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(retained_words),
                hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.substring_dedup(spark, sample_dir).collect(), expected)
