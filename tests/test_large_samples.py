"""Tests for the distributed, rank-based Shapiro-Wilk normality test against a reference on the sorted sample."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import standardise
from tests.support import assert_rows_equal, settings
from tillwise.operators.shapiro import compute_shapiro_weights, shapiro_wilk_by_ranks
from tillwise.queries import campaigns


def run_shapiro_wilk_by_ranks(spark, samples: list) -> list:
    keys = np.repeat(np.arange(len(samples)), list(map(len, samples)))
    df = spark.createDataFrame(
        pa.table({"key": keys, "amount": np.concatenate(samples).astype(float)})
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return [
            row[1:]
            for row in sorted(shapiro_wilk_by_ranks(df, "key", "amount").collect())
        ]


def reference_w_statistic(sample) -> float:
    return (
        np.corrcoef(compute_shapiro_weights(len(sample)), np.sort(sample))[0, 1] ** 2
        if np.ptp(sample)
        else 1.0
    )


def test_shapiro_wilk_matches_reference_for_published_tied_and_large_samples(spark):
    # Body weights of 11 men from Shapiro and Wilk (1965), and mileage of 32 cars from Henderson and Velleman (1981).
    body_weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    car_mpg = [
        21.0,
        21.0,
        22.8,
        21.4,
        18.7,
        18.1,
        14.3,
        24.4,
        22.8,
        19.2,
        17.8,
        16.4,
        17.3,
        15.2,
        10.4,
        10.4,
    ]
    car_mpg += [
        14.7,
        32.4,
        30.4,
        33.9,
        21.5,
        15.5,
        15.2,
        13.3,
        19.2,
        27.3,
        26.0,
        30.4,
        15.8,
        19.7,
        15.0,
        21.4,
    ]
    large_sample = np.random.default_rng(7).normal(1e6, 20, 12_001).round()
    z = standardise(large_sample)
    jarque_bera = len(z) * (np.mean(z**3) ** 2 / 6 + (np.mean(z**4) - 3) ** 2 / 24)
    expected = [
        (0.7888, 0.0067),
        (0.9476, 0.1229),
        (reference_w_statistic(large_sample), math.exp(-jarque_bera / 2)),
        (1.0, 1.0),
    ]
    actual = run_shapiro_wilk_by_ranks(
        spark, [body_weights, car_mpg, large_sample, [0.1] * 6000, [1, 2, 3, 4, 5]]
    )
    assert_rows_equal(actual, expected, 5.1e-5)
    assert actual[2][0] == pytest.approx(reference_w_statistic(large_sample), abs=1e-10)


def test_false_positive_rate_is_five_percent_for_large_normal_samples(spark):
    p_values = np.array(
        [
            p
            for _, p in run_shapiro_wilk_by_ranks(
                spark, list(np.random.default_rng(8).normal(size=(400, 250)))
            )
        ]
    )
    assert np.mean(p_values < 0.05) == pytest.approx(0.05, abs=0.03)
    assert np.median(p_values) == pytest.approx(0.5, abs=0.08)
