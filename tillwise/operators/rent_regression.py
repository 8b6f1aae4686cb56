"""Least-squares regression of tenant rent on all campaigns, where campaigns far outnumber months.

The system is underdetermined, so the minimum-norm solution is used. Neither the rent statements nor the campaigns
are collected to the driver:

* Monthly moments compress the statements into a matrix A with about one row per month and the same cross-products.
* A has one column per campaign, but the solution needs only the small Gram matrix A A', which Spark sums over the
  campaigns. With G as its pseudo-inverse, a column a has the coefficient a' G y, and |G a|^2 is its diagonal entry
  in the pseudo-inverse of A' A.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, expr, lit

from tillwise.kernels.pseudo_inverse import pseudo_inverse
from tillwise.operators.cleaning import clean_numbers
from tillwise.operators.least_squares import NO_VARIANCE_LEFT
from tillwise.operators.model_checks import (
    COEFFICIENT_COLUMNS,
    MIN_OBSERVATIONS,
    with_t_tests,
)
from tillwise.operators.rent_lasso import (
    CONTROLS,
    TARGET,
    Pattern,
    active_months,
    campaign_patterns,
    monthly_moments,
    season_patterns,
)
from tillwise.session import checkpoint, run_concurrently, stage

_ESTIMATES_SCHEMA = "feature string, kind string, coef double, std_err double, n_obs bigint, rank int, r_squared double"


def fit_rent_regression(rents: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the standardised coefficient and t-test for the intercept, each control and each campaign.

    `n_obs`, `rank` and `r_squared` repeat in every row, and the tests have `n_obs - rank` degrees of freedom. Campaigns
    active in the same months get identical estimates. Constant features have coefficient 0 and null test statistics.
    All test statistics are null if there is no residual variance. The result is empty if there are too few statements.
    """
    spark = rents.sparkSession
    controls = [name for name in CONTROLS if name in rents.columns]
    statements = clean_numbers(
        rents.filter("month_start IS NOT NULL"), [*controls, TARGET], "zero"
    )
    cells, activity = run_concurrently(
        spark,
        lambda: monthly_moments(statements, [*controls, TARGET]),
        lambda: checkpoint(active_months(facts)),
    )
    if sum(cell.n for cell in cells) < MIN_OBSERVATIONS:
        estimates = spark.createDataFrame([], _ESTIMATES_SCHEMA)
    else:
        estimates = _compute_estimates(
            _CompressedDesignMatrix(cells), controls, activity
        )
    with_stats = with_t_tests(estimates.selectExpr("*", "n_obs - rank AS df"))
    return with_stats.select(
        "feature", "kind", *COEFFICIENT_COLUMNS[1:], "n_obs", "rank", "r_squared"
    )


class _CompressedDesignMatrix:
    """Standardised design matrix with one row of means per month, plus a few rows for the within-month covariance."""

    def __init__(self, cells: list[Row]):
        self.months = [cell.month for cell in cells]
        self._counts, means, minimums, maximums, covariances = (
            np.array([cell[name] for cell in cells])
            for name in ("n", "avg", "min", "max", "covariances")
        )
        self.n_obs = int(self._counts.sum())
        has_variance = minimums.min(axis=0) < maximums.max(axis=0)
        month_weights = self._counts / self.n_obs
        self.means = month_weights @ means
        self._row_weights = np.sqrt(month_weights)[:, None]
        between_deviations = self._row_weights * (means - self.means)
        within_cov = (month_weights @ covariances).reshape(len(has_variance), -1)
        self.scales = has_variance * np.sqrt(
            np.square(between_deviations).sum(axis=0) + within_cov.diagonal()
        )
        inverse_scales = 1 / np.where(has_variance, self.scales, np.inf)
        eigenvalues, eigenvectors = np.linalg.eigh(
            within_cov * np.outer(inverse_scales, inverse_scales)
        )
        self.numbers = np.vstack(
            [
                between_deviations * inverse_scales,
                np.sqrt(eigenvalues.clip(0))[:, None] * eigenvectors.T * has_variance,
            ]
        )

    def indicators(self, patterns: Sequence[Pattern]) -> np.ndarray:
        """Return a standardised indicator column per pattern; all zeros if it is active in every month or in none."""
        active = np.zeros((len(self.months), len(patterns)))
        for column, pattern in enumerate(patterns):
            active[np.searchsorted(self.months, pattern), column] = 1
        active_rate = self._counts @ active / self.n_obs
        std_dev = np.where(
            (active_rate > 0) & (active_rate < 1),
            np.sqrt(active_rate * (1 - active_rate)),
            np.inf,
        )
        return np.pad(
            self._row_weights * (active - active_rate) / std_dev,
            ((0, len(self.means)), (0, 0)),
        )


def _compute_estimates(
    design: _CompressedDesignMatrix, controls: list[str], activity: DataFrame
) -> DataFrame:
    campaigns, patterns = campaign_patterns(activity, design.months)
    seasons = season_patterns(design.months)
    control_matrix = np.hstack(
        [design.indicators(list(seasons.values())), design.numbers[:, :-1]]
    )
    gram = control_matrix @ control_matrix.T
    partial_grams = patterns.mapInArrow(
        partial(_compute_partial_gram_matrices, design), "cell long, product double"
    )
    for flat_index, product in partial_grams.groupBy("cell").sum("product").collect():
        gram.flat[flat_index] += product

    gram_pinv, rank = pseudo_inverse(gram)
    target = design.numbers[:, -1]
    target_scale = design.scales[-1]
    residual_dof = design.n_obs - rank - 1
    unexplained_variance = np.square(target - gram @ gram_pinv @ target).sum()
    base_std_err = (
        target_scale * np.sqrt(unexplained_variance / residual_dof)
        if residual_dof > 0 and unexplained_variance >= NO_VARIANCE_LEFT
        else 0.0
    )

    def solve(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = gram_pinv @ columns
        return target_scale * target @ weights + 0.0, base_std_err * np.linalg.norm(
            weights, axis=0
        )

    @arrow_udf("coef double, std_err double")
    def estimate(months: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            solve(design.indicators(months.to_pylist())), ["coef", "std_err"]
        )

    pattern_estimates = stage(
        patterns.select("months", estimate("months").alias("estimate"))
    )
    campaign_estimates = campaigns.join(pattern_estimates, "months").selectExpr(
        "'camp_' || voucher_code AS feature", "'campaign' AS kind", "estimate.*"
    )
    coefs, std_errs = map(
        np.append, solve(control_matrix), (design.means[-1], base_std_err)
    )
    control_table = pa.table(
        {"feature": [*seasons, *controls, "const"], "coef": coefs, "std_err": std_errs}
    )
    control_estimates = activity.sparkSession.createDataFrame(control_table).withColumn(
        "kind", lit("control")
    )
    return campaign_estimates.unionByName(control_estimates).withColumns(
        {
            "std_err": expr("nullif(std_err, 0d)"),
            "n_obs": lit(design.n_obs).cast("bigint"),
            "rank": lit(rank + 1),
            "r_squared": lit(
                float(1 - unexplained_variance) if target_scale else None
            ).cast("double"),
        }
    )


def _compute_partial_gram_matrices(
    design: _CompressedDesignMatrix, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's contribution to A A', weighting each pattern by its number of campaigns."""
    for batch in batches:
        columns = design.indicators(batch["months"].to_pylist())
        flat_gram = (columns * batch["n_campaigns"].to_numpy() @ columns.T).ravel()
        yield pa.record_batch({"cell": np.arange(len(flat_gram)), "product": flat_gram})
