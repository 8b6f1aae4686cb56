"""Check regressions with collinear features against NumPy's pseudo-inverse of the dense design matrix."""

import numpy as np
import pytest

from tests.brute_force import standardise, t_critical, t_two_sided_p_value
from tests.support import assert_rows_equal, month
from tillwise.operators.rent_regression import fit_rent_regression
from tillwise.plans.tenant_reports import publish_rent_regression
from tillwise.sources.reports import read_section


def fit_with_pseudo_inverse(feature_names, columns, target):
    """Fit OLS with the pseudo-inverse and return the coefficient rows, design matrix rank and R-squared."""
    design = np.column_stack([np.ones(len(target)), columns])
    pseudo_inverse = np.linalg.pinv(design, rtol=1e-9)
    rank = np.linalg.matrix_rank(design, rtol=1e-9)
    residuals = target - design @ (pseudo_inverse @ target)
    dof = len(target) - rank
    std_errors = np.sqrt(residuals @ residuals / dof) * np.linalg.norm(
        pseudo_inverse, axis=1
    )
    rows = []
    for name, column, coef, std_error in zip(
        ["const", *feature_names], design.T, pseudo_inverse @ target, std_errors
    ):
        if column.any():
            p = t_two_sided_p_value(coef / std_error, dof)
            margin = t_critical(0.95, dof) * std_error
            rows.append(
                (
                    name,
                    coef,
                    std_error,
                    coef / std_error,
                    p,
                    coef - margin,
                    coef + margin,
                    p < 0.05,
                )
            )
        else:
            rows.append((name, 0.0, *[None] * 6))
    return rows, rank, 1 - residuals.var() / target.var()


@pytest.mark.parametrize(
    ("step", "effect", "r_squared"), [(60.0, 10.0, 1.0), (0.0, 0.0, None)]
)
def test_zero_residual_variance_gives_null_statistics(spark, step, effect, r_squared):
    rents_df = spark.createDataFrame(
        [(month(0), 100.0), (month(1), 100 + step)] * 5, ["month_start", "gto_rent"]
    )
    facts_df = spark.createDataFrame(
        [("A", month(1)), ("B", month(1)), ("C", month(9))],
        ["voucher_code", "month_start"],
    )
    coefs = {
        "const": 100 + step / 2,
        "month_2": effect,
        "camp_A": effect,
        "camp_B": effect,
        "camp_C": 0.0,
    }
    expected = [
        (name, coef, *[None] * 6, 10, 2, r_squared) for name, coef in coefs.items()
    ]
    assert_rows_equal(fit_rent_regression(rents_df, facts_df).drop("kind"), expected)


def test_records_error_for_too_few_rent_statements(spark, tmp_path):
    df = spark.sql(
        "SELECT 'A' AS voucher_code, DATE '2024-01-01' AS month_start, 1d AS gto_rent"
    )
    assert publish_rent_regression(df, df, str(tmp_path)).isEmpty()
    assert (
        "needs 10"
        in read_section(spark, f"{tmp_path}/rent_regression", "error", "message string")
        .first()
        .message
    )
