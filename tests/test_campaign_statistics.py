"""Check the campaign regression and hypothesis tests against dense, single-machine reference implementations."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import group_by_key, ols
from tests.support import assert_rows_equal
from tillwise.operators import campaign_model, campaign_tests, model_checks
from tillwise.operators.campaign_model import CampaignModel
from tillwise.operators.shapiro import shapiro_wilk
from tillwise.queries import campaigns, facts_in, regression

FACT_SCHEMA = "campaign_source string, sr_no bigint, receipt_no string, voucher_code string, amount double"


def reference_regression(facts, max_campaigns=67):
    codes = [(fact.voucher_code or "").strip() for fact in facts]
    code_counts = Counter(filter(None, codes))
    top_codes = set(
        sorted(code_counts, key=lambda code: (-code_counts[code], code))[:max_campaigns]
    )
    levels = np.array([code if code in top_codes else "other" for code in codes])
    features = sorted(set(levels))[1:]
    model = ols(
        [brute_force.standardise(levels == level) for level in features],
        [fact.amount for fact in facts],
    )
    return model, brute_force.coefficient_rows(
        model, [f"camp_{level}" for level in features]
    )


def reference_t_tests(facts):
    overall_mean = round(float(np.mean([fact.amount for fact in facts])), 4)
    rows = []
    for code, campaign_facts in group_by_key(
        facts, lambda fact: fact.voucher_code
    ).items():
        amounts = np.array([fact.amount for fact in campaign_facts])
        test_result = (None,) * 5
        mean_diff = amounts.mean() - overall_mean
        if len(amounts) > 1:
            t = (
                mean_diff / amounts.std(ddof=1) * math.sqrt(len(amounts))
                if np.ptp(amounts)
                else None
            )
            p = (
                0.0
                if t is None
                else brute_force.t_two_sided_p_value(t, len(amounts) - 1)
            )
            test_result = (
                mean_diff,
                t,
                p,
                p < 0.05,
                "above" if mean_diff > 0 else "below",
            )
        if code is not None:
            rows.append(
                (
                    code,
                    max(fact.campaign_source for fact in campaign_facts),
                    len(amounts),
                    amounts.mean(),
                    overall_mean,
                    *test_result,
                )
            )
    rows.sort(key=lambda row: (not row[8], -round(row[5] or 0, 4), row[0]))
    return [(*row, position) for position, row in enumerate(rows, start=1)]


def test_normality_test_sample_size_limit_is_configurable(spark):
    facts_df = spark.createDataFrame(
        [("mall", n, "r", "A", 2.0**n) for n in range(40)], FACT_SCHEMA
    )
    moments_df = campaign_tests.compute_campaign_moments(facts_df)
    assert [
        campaign_tests.run_normality_tests(moments_df, facts_df, limit).first().normal
        for limit in (39, 40)
    ] == [True, False]


def test_folds_split_duplicates_and_are_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr("if(id < 6000, 0, id) AS value")
    fold_assignments = [
        model_checks.with_folds(df.repartition(n)).collect() for n in (1, 7)
    ]
    assert_rows_equal(*fold_assignments)
    assert all(
        abs(size - 3000) < 4 * math.sqrt(9000)
        for size in Counter(row.fold for row in fold_assignments[0]).values()
    )


def test_model_with_zero_residual_variance_returns_only_coefficients(spark):
    facts_df = spark.createDataFrame(
        [("mall", 1, "r", "A", 0.1)] * 6 + [("mall", 2, "r", "B", 0.7)] * 6, FACT_SCHEMA
    )
    model = CampaignModel(facts_df)
    assert_rows_equal(
        model.coefficients(),
        [("const", 0.4, *[None] * 6), ("camp_B", 0.3, *[None] * 6)],
    )
    assert_rows_equal(model.fit(), [(12, 2, 1.0, 1.0, *[None] * 6)])
    assert CampaignModel(facts_df.limit(9)).coefficients().isEmpty()
    assert campaign_model.cross_validate(facts_df.limit(9)).isEmpty()


def test_constant_amounts_at_overall_mean_are_not_significant(spark):
    facts_df = spark.createDataFrame([("mall", 1, "r", "A", 0.1)] * 3, FACT_SCHEMA)
    moments_df = campaign_tests.compute_campaign_moments(facts_df)
    assert_rows_equal(
        campaign_tests.t_tests(moments_df),
        [("A", "mall", 3, 0.1, 0.1, 0.0, None, None, False, "below")],
    )
    assert_rows_equal(
        campaign_tests.run_normality_tests(moments_df, facts_df),
        [("A", "mall", 3, 0.1, 0.0, 1.0, 1.0, True)],
    )


def test_shapiro_wilk_matches_published_values(spark):
    # The first sample is the weights of eleven men in Shapiro and Wilk (1965).
    samples = [
        [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
        [1, 2, 3, 4, 5],
        [100, 120, 140],
        [1, 1, 2],
    ]
    samples_df = spark.createDataFrame(
        [(list(map(float, sample)),) for sample in samples], "sample array<double>"
    )
    assert_rows_equal(
        shapiro_wilk(samples_df, 30),
        [(0.7888, 0.0067), (0.9868, 0.9672), (1.0, 1.0), (0.75, 0.0)],
        5.1e-5,
    )


def test_shapiro_wilk_false_positive_rate_is_five_percent(spark):
    rng = np.random.default_rng(1)
    samples = [
        (n, sorted(rng.normal(size=n).tolist()))
        for n in (3, 4, 5, 6, 11, 12, 30)
        for _ in range(3000)
    ]
    results = shapiro_wilk(
        spark.createDataFrame(samples, "size int, sample array<double>"), 30
    ).collect()
    for p_values in group_by_key(
        results, lambda row: row.size, lambda row: row.shapiro_p
    ).values():
        assert np.mean(np.array(p_values) < 0.05) == pytest.approx(0.05, abs=0.015)
        assert np.median(p_values) == pytest.approx(0.5, abs=0.04)
