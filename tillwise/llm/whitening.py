"""Embedding whitening with an exact covariance, which does not depend on how the rows are partitioned.

Vectors are quantised to integers and centred. Only squares are aggregated: of each dimension and of each pairwise sum.
The polarisation identity, cov(a, b) = (var(a + b) - var(a) - var(b)) / 2, recovers the cross-covariances.
In floating point that difference would cause catastrophic cancellation, so all sums use arbitrary-precision integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    forall,
    format_string,
    raise_error,
    transform,
    when,
)

from tillwise.functions.numbers import is_finite
from tillwise.llm.ragged import build_list_array

# Partial sums are split into digits of this many bits, which Spark aggregates as decimals.
_DIGIT_BITS = 62
_MAX_LONG = 2**63 - 1


def quantise_with_offset(
    embeddings: DataFrame, scale: int = 1024, offset: int = 0
) -> DataFrame:
    """Convert `vec_id` and `embedding` to `vec_id` and an integer `vector` of floor(scale * entry) + offset.

    Drops rows whose embedding is null or has a null or non-finite entry. Raises if an entry is too large for 64 bits.
    """

    def quantise_entry(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        overflow = raise_error(
            format_string(
                "an entry is too large for a grid of 64-bit integers: %s", entry
            )
        )
        return when(
            F.abs(scaled) + abs(offset) < 2.0**62, floor(scaled) + offset
        ).otherwise(overflow)

    valid_df = embeddings.filter(forall("embedding", lambda entry: is_finite(entry)))
    return valid_df.select(
        col("vec_id").cast("long"),
        transform("embedding", quantise_entry).alias("vector"),
    )


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of `n` vectors, represented as an integer `pivot` plus `remainders` / n."""

    n: int
    pivot: np.ndarray
    remainders: np.ndarray
    padding: int

    def from_pivot(self, vectors: pa.Array) -> np.ndarray:
        """Pad the vectors into a matrix and subtract the pivot."""
        lengths = vectors.value_lengths().to_numpy()
        if lengths.max(initial=0) > len(self.pivot):
            raise ValueError(
                f"a vector has {lengths.max()} entries, but the fit has only {len(self.pivot)}"
            )
        matrix = np.full((len(vectors), len(self.pivot)), self.padding, np.int64)
        matrix[np.arange(len(self.pivot)) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix - self.pivot


@dataclass(frozen=True)
class WhiteningModel:
    """The population `covariance`, its `eigenvalues` in descending order, and their unit `components` as rows."""

    centre: ExactMean
    covariance: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    def explained(self) -> np.ndarray:
        """Return each component's explained variance ratio, or 0 if the total variance is 0."""
        return self.eigenvalues / (self.covariance.trace() or 1)

    def apply(self, vectors: DataFrame, n_components: int | None = None) -> DataFrame:
        """Return each vector's `vec_id`, `whitened` coordinates on the first `n_components`, and `deviation`.

        Coordinates on zero-variance components are 0. The deviation is the squared distance from the mean times
        n squared, as an exact integer, or null if it overflows 64 bits.
        """
        centre = self.centre
        std_devs = np.sqrt(self.eigenvalues[:n_components])
        projection = self.components[:n_components].T / np.where(
            std_devs > 0, std_devs, np.inf
        )

        @arrow_udf("whitened array<double>, deviation long")
        def whiten(batch: pa.Array) -> pa.Array:
            shifted = centre.from_pivot(batch)
            whitened = (shifted - centre.remainders / centre.n) @ projection
            scaled = (
                _widen_if_overflow_risk(shifted, centre.n, terms=shifted.shape[1])
                * centre.n
                - centre.remainders
            )
            squared_norms = (scaled * scaled).sum(axis=1)
            overflows = squared_norms > _MAX_LONG
            deviation = pa.array(
                np.where(overflows, 0, squared_norms).astype(np.int64), mask=overflows
            )
            coordinates = build_list_array(
                np.arange(len(batch) + 1) * whitened.shape[1], whitened.ravel()
            )
            return pa.StructArray.from_arrays(
                [coordinates, deviation], ["whitened", "deviation"]
            )

        return vectors.select("vec_id", whiten("vector").alias("result")).select(
            "vec_id", "result.*"
        )


def fit_whitening(vectors: DataFrame, padding: int = 0) -> WhiteningModel:
    """Fit to the output of `quantise_with_offset` in two passes, collecting only sums per pair of dimensions.

    Duplicate rows all count, and ids are ignored. Shorter vectors are padded with `padding`. Empty input gives no
    components. Each component's largest-magnitude entry is positive; equal eigenvalues get any orthogonal basis.
    """
    centre = _compute_exact_mean(vectors, padding)
    width = len(centre.pivot)
    digits = vectors.select("vector").mapInArrow(
        partial(_sum_squares, centre), "cell long, place long, digit long"
    )
    totals = digits.groupBy("cell", "place").agg(
        F.sum(col("digit").cast("decimal(28, 0)"))
    )
    squares = np.zeros((width, width), object)
    for cell, place, total in totals.collect():
        squares.flat[cell] += int(total) << _DIGIT_BITS * place

    # With sums of squares around the pivot, n^2 * variance = n * squares - remainder^2.
    remainders = centre.remainders.astype(object)
    variances = centre.n * squares.diagonal() - remainders**2
    pair_variances = (
        centre.n * (squares + squares.T) - np.add.outer(remainders, remainders) ** 2
    )
    np.fill_diagonal(pair_variances, 4 * variances)
    covariance = (
        (pair_variances - np.add.outer(variances, variances)) / (2 * centre.n**2)
    ).astype(float)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvalues[
        eigenvalues < eigenvalues.max(initial=0) * np.finfo(float).eps * width
    ] = 0
    components = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[::-1]
    ]
    return WhiteningModel(
        centre, covariance, eigenvalues[::-1], np.reshape(components, (width, width))
    )


def identity_error(whitened: DataFrame) -> float | None:
    """Return the maximum absolute difference between the `whitened` covariance and the identity, or None if empty."""
    exploded = whitened.selectExpr("whitened", "posexplode(whitened) AS (i, one)")
    pairs = exploded.selectExpr(
        "i", "one", "posexplode(slice(whitened, 1, i + 1)) AS (j, other)"
    )
    errors = pairs.groupBy("i", "j").agg(
        expr("abs(covar_pop(one, other) - int(i = j)) AS error")
    )
    return errors.agg(F.max("error")).first()[0]


def _compute_exact_mean(vectors: DataFrame, padding: int) -> ExactMean:
    """Compute the exact mean. A dummy entry is prepended to every vector so that dimension 0 gives the row count."""
    entries = vectors.selectExpr(
        "posexplode(array(0L) || vector) AS (dimension, entry)"
    )
    dimension_stats = entries.groupBy("dimension").agg(
        F.count("*"), F.sum(col("entry").cast("decimal(28, 0)"))
    )
    (_, n, _), *dimensions = sorted(dimension_stats.collect()) or [(0, 0, 0)]
    means = [
        divmod(int(total) + (n - count) * padding, n) for _, count, total in dimensions
    ]
    return ExactMean(n, *np.array(means, np.int64).reshape(-1, 2).T, padding)


def _widen_if_overflow_risk(matrix: np.ndarray, factor: int, terms: int) -> np.ndarray:
    """Cast the matrix to Python integers if a sum of `terms` squares of `factor` times an entry might overflow."""
    max_magnitude = factor * (int(np.abs(matrix).max(initial=0)) + 1)
    return matrix if terms * max_magnitude**2 <= _MAX_LONG else matrix.astype(object)


def _sum_squares(
    centre: ExactMean, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sums of squares as digits: x_i^2 in cell (i, i), and (x_i + x_j)^2 in cell (i, j), j > i."""
    totals = np.zeros((len(centre.pivot),) * 2, object)
    for batch in batches:
        dimensions = np.ascontiguousarray(
            _widen_if_overflow_risk(centre.from_pivot(batch[0]), 2, terms=len(batch)).T
        )
        for i, dimension in enumerate(dimensions):
            sums = dimensions[i:] + dimension
            sums[0] = dimension
            totals[i, i:] += (sums * sums).sum(axis=1).astype(object)
    remaining, place = totals.ravel(), 0
    while len(cells := np.flatnonzero(remaining)):
        digits = (remaining[cells] % 2**_DIGIT_BITS).astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "place": np.full(len(cells), place), "digit": digits}
        )
        remaining = remaining >> _DIGIT_BITS
        place = place + 1
