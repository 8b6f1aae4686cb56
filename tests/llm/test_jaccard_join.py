import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_same_rows,
    create_corpus_df,
    apply_random_edits,
    generate_text,
)
from tillwise.llm import jaccard_join, queries
from tillwise.llm.components import connected_components
from tillwise.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tillwise.llm.minhash import MinHasher, min_required_matches, signature_matrix
from tillwise.llm.workspace import Workspace


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.5, 2)])
def test_matches_brute_force_on_edge_cases(spark, odd_docs, threshold, width):
    actual_df = similarity_classes(
        create_corpus_df(spark, odd_docs), threshold, width
    ).select("doc_id", "class_id", "n_links")
    assert_same_rows(
        actual_df.collect(),
        brute_force.cluster_near_duplicates(odd_docs, threshold, width),
    )


def test_dense_cluster_and_chain_spanning_many_tiles(spark):
    rng = random.Random(5)
    original = generate_text(rng, 150)
    chain = [generate_text(rng, 150)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = chain + [
        apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(200)
    ]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    actual_df = similarity_classes(
        create_corpus_df(spark, docs), texts_per_block=6
    ).select("doc_id", "class_id", "n_links")
    assert_same_rows(actual_df.collect(), brute_force.cluster_near_duplicates(docs))


@pytest.mark.parametrize("size", [150, 600])
def test_shuffled_rows_scale_linearly_with_cluster_size(spark, monkeypatch, size):
    row_counts = []

    def spy_map_tiles(tiles_df, *args, map_tiles=jaccard_join.map_tiles):
        row_counts.append(tiles_df.count())
        return map_tiles(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "map_tiles", spy_map_tiles)
    rng = random.Random(7)
    original = generate_text(rng, 150)
    core_texts = [f"{apply_random_edits(rng, original, 1)} own{i}" for i in range(size)]
    outlier_texts = [
        apply_random_edits(rng, original, n_edits) for n_edits in (3, 4, 4, 5, 6, 9)
    ]
    docs = list(enumerate(outlier_texts + core_texts + core_texts[:9]))
    actual_df = similarity_classes(
        create_corpus_df(spark, docs), texts_per_block=8
    ).select("doc_id", "class_id", "n_links")
    assert_same_rows(actual_df.collect(), brute_force.cluster_near_duplicates(docs))
    n_signature_rows, n_text_rows = row_counts
    assert (
        n_signature_rows < 1.5 * MinHasher(5, 0.8, 1e-6).bands * size
        and n_text_rows < 2 * size
    )


def test_null_id_sorts_after_max_id(spark):
    docs = [
        (None, "one text"),
        (2**63 - 1, "one text"),
        (None, "one  text"),
        (None, " one text"),
    ]
    assert [
        row.doc_id
        for row in drop_near_duplicates(create_corpus_df(spark, docs)).collect()
    ] == [2**63 - 1]


def test_keeps_one_row_per_cluster(spark, odd_docs):
    deduped_rows = drop_near_duplicates(create_corpus_df(spark, odd_docs)).collect()
    assert_same_rows(
        ((row.doc_id,) for row in deduped_rows),
        {row[1:2] for row in brute_force.cluster_near_duplicates(odd_docs)},
    )
    assert all((row.doc_id, row.text) in odd_docs for row in deduped_rows)
    assert_extra_columns_preserved(deduped_rows)


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_docs):
    assert_same_rows(
        queries.jaccard_join(spark, sample_dir).collect(),
        brute_force.cluster_near_duplicates(sample_docs),
    )


@pytest.mark.parametrize("compared", [32, 160])
def test_pruning_bound_is_min_matches_where_posterior_reaches_tolerance(compared):
    def posterior(matches):
        similarity = np.linspace(0, 1, 200_001)
        density = similarity**matches * (1 - similarity) ** (compared - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(compared, 0.8, 1e-6)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)


@pytest.mark.parametrize(("own_words", "surviving"), [(10, 1000), (80, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    own_words, surviving
):
    hasher = MinHasher(1, 0.8, 1e-6)
    texts = (
        " ".join(
            [
                *(f"{pair}-{n}" for n in range(80)),
                *(f"{pair}{side}{n}" for n in range(own_words)),
            ]
        )
        for pair in range(1000)
        for side in "ab"
    )
    signatures = signature_matrix(
        [hasher.signature(hasher.shingles(text.encode())) for text in texts]
    )
    left, right = hasher.survivors(
        signatures, np.arange(0, 2000, 2), np.arange(1, 2000, 2)
    )
    assert (
        len(left) == surviving
        and (hasher.first_shared_band(signatures, left, right) >= 0).all()
    )


def test_connected_components_of_long_paths_with_random_node_ids(spark):
    nodes = random.Random(6).sample(range(600), 600)
    paths = nodes[:500], nodes[500:]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    with Workspace(spark) as workspace:
        actual = connected_components(
            spark.createDataFrame(edges, "node long, root long"), workspace
        ).collect()
    assert_same_rows(
        actual,
        [(node, min(path)) for path in paths for node in path if node != min(path)],
    )
