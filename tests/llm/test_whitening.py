import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, settings
from tillwise.llm import queries
from tillwise.llm.whitening import fit_whitening, quantise_with_offset

CONFLICTING_COLUMNS = (
    "vector",
    "whitened",
    "deviation",
    "n",
    "component",
    "result",
    "place",
)


def write_embeddings(output_dir, rows) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    embeddings = [row[1] for row in rows]
    columns = {"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(pa.float64()))}
    extra_columns = {
        name: pa.array(["other"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    pq.write_table(
        pa.table(columns | extra_columns), f"{output_dir}/embeddings.parquet"
    )
    return str(output_dir)


def centre_embeddings(embeddings) -> np.ndarray:
    """Return n * vector - column sums for each of the n quantised vectors, using exact Python integers."""
    n_dims = max(map(len, embeddings))
    quantised = [
        [math.floor(1024 * x) + 100_000 for x in [*row, *[0] * (n_dims - len(row))]]
        for row in embeddings
    ]
    return len(quantised) * np.array(quantised, object) - np.array(
        quantised, object
    ).sum(axis=0)


def reference_whitening(rows):
    centred = centre_embeddings([embedding for _, embedding in rows])
    n = len(rows)
    covariance = (centred.T @ centred / n**3).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    for component, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[::-1][:8], eigenvectors.T[::-1]), start=1
    ):
        direction = (
            eigenvector * np.sign(max(eigenvector, key=abs)) / math.sqrt(eigenvalue)
        )
        for (vec_id, _), row in zip(rows, centred):
            yield vec_id, component, n, row @ row, float(row / n @ direction), float(
                eigenvalue / covariance.trace()
            ), 0.0


def test_sample_matches_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert_rows_equal(
        queries.embedding_whitening(spark, sample_dir), reference_whitening(rows)
    )


def test_edge_case_rows_match_reference(spark, tmp_path):
    valid_rows = list(
        enumerate(np.random.default_rng(1).normal(3, [1, 2, 0.1], (30, 3)).tolist())
    )
    valid_rows += [
        valid_rows[0],
        valid_rows[0],
        (None, [1.0, -1e-9, 0.0]),
        (31, [2.0]),
        (32, []),
    ]
    invalid_rows = [
        (40, None),
        (41, [None, 1.0]),
        (42, [math.nan] * 9),
        (43, [1.0, -math.inf]),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = queries.embedding_whitening(
            spark, write_embeddings(tmp_path, valid_rows + invalid_rows)
        ).collect()
    assert_rows_equal(actual, reference_whitening(valid_rows))


def test_covariance_avoids_float_cancellation_and_long_overflow(spark):
    rows = list(
        enumerate(
            np.random.default_rng(2)
            .normal([1e14, 0, 5], [0.01, 1e12, 0.01], (200, 3))
            .tolist()
        )
    )
    centred = centre_embeddings([embedding for _, embedding in rows])
    for n_partitions in (1, 5):
        vectors_df = quantise_with_offset(
            spark.createDataFrame(rows, ["vec_id", "embedding"]).repartition(
                n_partitions
            )
        )
        model = fit_whitening(vectors_df)
        assert model.covariance.tolist() == (centred.T @ centred / 200**3).tolist()
    assert {row.deviation for row in model.apply(vectors_df).collect()} == {None}


def test_handles_zero_variance_components_and_empty_input(spark, tmp_path):
    def run_whitening(*rows):
        return queries.embedding_whitening(
            spark, write_embeddings(tmp_path, rows)
        ).drop("n", "deviation")

    expected_collinear = [
        (1, 1, -1.0, 1.0, 1.0),
        (2, 1, 1.0, 1.0, 1.0),
        (1, 2, 0.0, 0.0, 1.0),
        (2, 2, 0.0, 0.0, 1.0),
    ]
    assert_rows_equal(
        run_whitening((1, [0.0, 0.0]), (2, [1.0, 2.0])), expected_collinear
    )
    assert_rows_equal(run_whitening((1, [0.5])), [(1, 1, 0.0, 0.0, 1.0)])
    assert run_whitening((1, []), (2, None)).isEmpty() and run_whitening().isEmpty()


def test_whitens_components_with_equal_eigenvalues(spark, tmp_path):
    unit_vectors = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, [0.0, -1.0]),
    ]
    result_df = queries.embedding_whitening(
        spark, write_embeddings(tmp_path, unit_vectors)
    )
    assert_rows_equal(result_df.select("explained", "identity_error"), [(0.5, 0.0)] * 8)


def test_quantisation_overflow_error_reports_value(spark, tmp_path):
    with pytest.raises(
        Exception, match="too large for a grid of 64-bit integers: -1.0E30"
    ):
        queries.embedding_whitening(spark, write_embeddings(tmp_path, [(1, [-1e30])]))
