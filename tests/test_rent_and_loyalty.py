"""Tests for the rent and tenant sales models against dense, single-node reference implementations."""

import math

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import group_by_key, ols, standardise, t_two_sided_p_value
from tests.support import assert_rows_equal, normalise_key, read_rows, stated
from tillwise.operators.cleaning import filter_complete_cases
from tillwise.operators.model_checks import with_folds
from tillwise.operators.tenants import join_trade_type
from tillwise.queries import facts_in, rent, read_rents
from tillwise.sources.raw import RawTables
from tillwise.sources.schemas import GTO_RENTS, TENANT_LEASES


def is_finite(value):
    return value is not None and math.isfinite(value)


def read_complete_statements(data_dir, features):
    return [
        row
        for row in read_rows(data_dir, GTO_RENTS)
        if all(is_finite(row[name]) for name in ("gto_rent", *features))
    ]


def fit(rows, target, features):
    return ols(
        [standardise([row[name] for row in rows]) for name in features],
        [row[target] for row in rows],
    )


def align_monthly_sales(data_dir):
    sales_by_month = {
        row.month_start: row.total_gto_amount for row in stated(data_dir, "gto_mom")
    }
    activity_rows = [
        row
        for row in sorted(stated(data_dir, "activity_mom"))
        if row.month_start in sales_by_month
    ]
    return activity_rows, [sales_by_month[row.month_start] for row in activity_rows]


def test_regression_by_trade(spark, data_dir):
    trade_by_shop = {
        lease.shop_name: lease.trade_type
        for lease in sorted(stated(data_dir, "tidy_leases"), reverse=True)
    }
    statements = read_complete_statements(data_dir, rent.TRAFFIC_AND_AREA_FEATURES)
    expected = []
    expected_residuals = []
    for trade, rows in group_by_key(
        statements, lambda row: trade_by_shop.get(normalise_key(row["shop_name"]))
    ).items():
        if trade and len(rows) >= 10:
            non_constant_features = [
                name
                for name in rent.TRAFFIC_AND_AREA_FEATURES
                if len({row[name] for row in rows}) > 1
            ]
            model = fit(rows, "gto_rent", non_constant_features)
            expected_residuals += zip(
                [row["row_no"] for row in rows],
                model.residuals / model.residuals.std(ddof=1),
            )
            terms = brute_force.coefficient_rows(model, non_constant_features)
            terms += [
                (name, 0.0, *[None] * 6)
                for name in rent.TRAFFIC_AND_AREA_FEATURES
                if name not in non_constant_features
            ]
            expected += [(trade, *term, len(rows)) for term in terms]
    assert_rows_equal(rent.rent_regression_by_trade(spark, data_dir), expected, 1e-7)
    assert_rows_equal(
        rent.rent_residuals(spark, data_dir).select("row_no", "std_resid").dropna(),
        expected_residuals,
    )


def test_cross_validation_by_trade(spark, sample_dir):
    columns = ["gto_rent", *rent.TRAFFIC_AND_AREA_FEATURES]
    statements_df = join_trade_type(
        read_rents(spark, sample_dir),
        RawTables(spark, sample_dir).required(TENANT_LEASES),
    )
    rows_with_folds = with_folds(
        filter_complete_cases(statements_df, columns).select("trade_type", *columns)
    ).collect()
    expected = []
    for trade, rows in group_by_key(
        rows_with_folds, lambda row: row.trade_type, lambda row: row[1:]
    ).items():
        (y, *x, fold), fold_metrics = np.transpose(rows), []
        for held_out in (fold == fold_id for fold_id in range(3)):
            intercept, *slopes = ols(
                [column[~held_out] for column in x], y[~held_out]
            ).coef
            residuals = (y - intercept - np.dot(slopes, x))[held_out]
            fold_metrics.append(
                (
                    np.mean(residuals**2) ** 0.5,
                    np.abs(residuals).mean(),
                    np.mean(residuals**2) / y[held_out].var(),
                )
            )
        rmse, mae, unexplained_variance_ratio = np.transpose(fold_metrics)
        if all(np.ptp(column) for column in x):
            expected.append(
                (
                    trade,
                    rmse.mean(),
                    rmse.std(),
                    mae.mean(),
                    1 - unexplained_variance_ratio.mean(),
                )
            )
    actual_df = rent.rent_model_cv(spark, sample_dir)
    assert len(expected) > 5
    assert_rows_equal(
        actual_df.filter(actual_df.trade_type.isin([row[0] for row in expected])),
        expected,
        1e-6,
    )


def test_variance_inflation(spark, data_dir):
    features = rent.RENT_MODEL_FEATURES["full"]
    expected = []
    for name in features:
        vif = 1 / (
            1
            - fit(
                read_complete_statements(data_dir, features),
                name,
                set(features) - {name},
            ).r2
        )
        expected.append(
            (name, vif, "high" if vif > 10 else "moderate" if vif > 5 else "ok")
        )
    assert_rows_equal(rent.rent_feature_vif(spark, data_dir), expected, 5.1e-5)


def test_model_comparison(spark, data_dir):
    rows = read_complete_statements(data_dir, rent.RENT_MODEL_FEATURES["full"])
    expected = []
    for model_key, features in rent.RENT_MODEL_FEATURES.items():
        model = fit(rows, "gto_rent", features)
        significant_terms = sorted(
            name + "-+"[int(t > 0)]
            for name, t in zip(features, model.t[1:])
            if t_two_sided_p_value(t, model.df) < 0.05
        )
        p_value = brute_force.f_survival(model.f, model.k - 1, model.df)
        expected.append(
            (
                model_key,
                model.n,
                model.r2,
                round(model.adjusted, 4),
                p_value,
                ", ".join(significant_terms),
            )
        )
    best = max(expected, key=lambda row: row[3])
    assert_rows_equal(
        rent.rent_model_summary(spark, data_dir),
        [(*row, row is best) for row in expected],
        5.1e-5,
    )


def assert_kkt_conditions(negative_gradient, weights, penalty):
    assert np.abs(negative_gradient).max() <= penalty * (1 + 1e-5)
    assert negative_gradient[weights != 0] == pytest.approx(
        penalty * np.sign(weights[weights != 0]), rel=1e-5
    )
