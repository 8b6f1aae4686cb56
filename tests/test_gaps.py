"""Check gap filling and the downstream decomposition and forecasts against held-out values of synthetic series."""

import math

import numpy as np
import pytest

from tests.brute_force import group_by_key
from tests.support import assert_rows_equal, month
from tillwise.operators.gaps import fill_gaps, fill_gaps_and_forecast

SERIES_SCHEMA = "shop string, month_start date, value double"
MISSING_MONTHS = {5, 14, 15, 31, 44}


def true_sales(month_index: int) -> float:
    return 1000 + 8 * month_index + 150 * math.sin(month_index * math.pi / 6)


@pytest.mark.parametrize(
    ("fill", "missing"),
    [("linear", [2.0, -2.0]), ("previous", [6.0, 6.0]), ("zero", [0.0, 0.0])],
)
def test_fill_methods_impute_missing_months(spark, fill, missing):
    rows = [
        ("a", month(-2), None),
        ("a", month(-1), 6.0),
        ("a", month(1), None),
        ("a", month(2), -6.0),
    ]
    filled_df = fill_gaps(
        spark.createDataFrame([*rows, ("b", month(0), 0.0)], SERIES_SCHEMA),
        ["shop"],
        fill,
    )
    expected = [
        ("a", month(n), value, n in (0, 1))
        for n, value in enumerate([6.0, *missing, -6.0], start=-1)
    ]
    assert_rows_equal(filled_df, [*expected, ("b", month(0), 0.0, False)], 0)


def test_decomposition_and_forecast_with_gaps_approximate_complete_series(spark):
    observed_months = {
        "gapped": set(range(48)) - MISSING_MONTHS,
        "six_in_two_years": {0, 1, 7, 12, 20, 23},
        "five_in_three_years": {0, 9, 18, 27, 35},
        "under_two_years": set(range(23)) - MISSING_MONTHS,
    }
    rows = [
        (shop, month(n), true_sales(n))
        for shop, month_indices in observed_months.items()
        for n in month_indices
    ]
    results = fill_gaps_and_forecast(
        spark.createDataFrame(rows, SERIES_SCHEMA), ["shop"], horizon=12, level=0.9
    ).collect()
    rows_by_shop = group_by_key(sorted(results), lambda row: row.shop)
    for shop, month_indices in observed_months.items():
        is_modelled = shop in ("gapped", "six_in_two_years")
        expected_kinds = [
            "observed" if n in month_indices else "filled"
            for n in range(max(month_indices) + 1)
        ]
        assert [row.kind for row in rows_by_shop[shop]] == expected_kinds + [
            "forecast"
        ] * 12 * is_modelled
        assert all(
            (row.trend is not None) == (is_modelled and row.kind != "forecast")
            for row in rows_by_shop[shop]
        )

    history = rows_by_shop["gapped"][:48]
    forecasts = rows_by_shop["gapped"][48:]
    true_values = np.array([true_sales(n) for n in range(60)])
    assert [row.value for row in history] == pytest.approx(true_values[:48], rel=0.04)
    assert [row.trend for row in history] == pytest.approx(
        1000 + 8 * np.arange(48), rel=0.01
    )
    assert [row.forecast for row in forecasts] == pytest.approx(
        true_values[48:], rel=0.02
    )
    assert [row.damped_forecast for row in forecasts] == pytest.approx(
        true_values[48:], rel=0.03
    )
    assert all(
        row.lower_bound < row.forecast < row.upper_bound and row.value is None
        for row in forecasts
    )
