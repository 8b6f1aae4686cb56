import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows
from tillwise.llm import queries
from tillwise.llm.top_k import SortedLists, quantise, top_inner_products

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, vector string, score string"


def to_integer_vectors(rows):
    return [
        (vec_id, [math.floor(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]


def create_quantised_df(spark, rows):
    return quantise(
        spark.createDataFrame(
            [(*row, "other", "other") for row in rows], EMBEDDINGS_SCHEMA
        )
    )


def test_edge_case_vectors_with_many_ties_in_small_blocks(spark):
    rng = random.Random(10)
    values = [-0.5, -0.001, 0.0, 0.25, 0.5]
    valid_rows = [
        (vec_id, rng.choices(values, k=rng.choice([0, 2, 3, 3, 3])))
        for vec_id in range(-20, 200)
    ]
    valid_rows += [(300, [0.0] * 3), (301, [1e6, -1e6]), *[(302, [9.0] * 3)] * 8]
    invalid_rows = [
        (400, None),
        (401, [None, 1.0]),
        (402, [math.nan]),
        (403, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = create_quantised_df(spark, valid_rows + invalid_rows)
    result_df = top_inner_products(
        vectors_df, vectors_df, candidates_per_block=60, queries_per_block=100
    )
    candidates = to_integer_vectors(valid_rows)
    assert_same_rows(
        result_df.collect(),
        brute_force.top_k_inner_products(dict(candidates).items(), candidates, 5),
    )


def test_large_vectors_raise_only_when_returned_score_overflows(spark):
    candidates_df = create_quantised_df(
        spark, [(2, [2e7, 0.0]), (3, [1.0, 1e30]), (4, [-1e30, 0.0]), (5, [0.5, 0.0])]
    )
    result_df = top_inner_products(
        create_quantised_df(spark, [(1, [1.0, 0.0])]),
        candidates_df,
        k=2,
        candidates_per_block=1,
    )
    assert_same_rows(
        result_df.collect(), [(1, 1, 2, 65536 * 20_000_000), (1, 2, 3, 65536)]
    )
    with pytest.raises(
        Exception, match="the score of 3 for query 1 does not fit 64 bits"
    ):
        top_inner_products(
            create_quantised_df(spark, [(1, [0.0, 1.0])]), candidates_df, k=2
        ).collect()


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_quantised_df(spark, [(1, [1.0]), (2, [-1.0])])
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df).collect(),
        [(1, 1, 2, -65536), (2, 1, 1, -65536)],
    )
    assert top_inner_products(vectors_df, create_quantised_df(spark, [])).isEmpty()
    assert top_inner_products(create_quantised_df(spark, []), vectors_df).isEmpty()


def test_search_terminates_early_on_score_bound():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    query = np.array([5, -2, 0])
    _, scores, depth = SortedLists(np.arange(len(vectors)), vectors).search(
        query, own_id=-1, k=5
    )
    assert (
        scores.tolist() == sorted(vectors @ query, reverse=True)[:5] and depth <= 1024
    )


def test_sample_matches_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    vectors = to_integer_vectors(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())
    )
    expected = brute_force.top_k_inner_products(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    assert_same_rows(queries.exact_top_k(spark, sample_dir).collect(), expected)
