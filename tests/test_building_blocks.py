"""Tests for the distributed primitives, run with partition coalescing disabled so data spans many partitions."""

import math
from collections import Counter
from fractions import Fraction
from statistics import NormalDist, median

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, desc, lit

from tests import brute_force
from tests.brute_force import group_by_key
from tests.support import assert_rows_equal, settings, stated
from tillwise.functions import distributions
from tillwise.functions.numbers import (
    format_decimal,
    round_half_even,
    parse_decimal,
    parse_integer,
)
from tillwise.functions.text import WHITE_SPACE, trimmed
from tillwise.operators import cleaning, model_checks
from tillwise.operators.ordering import with_copy_number, with_position
from tillwise.operators.quantiles import RankedColumns, exact_quantiles, grouped_median
from tillwise.operators.sketches import (
    FENCE_QUANTILES,
    estimate_distinct_receipts,
    build_receipt_sketches,
)
from tillwise.queries.cleaning import approx_outlier_fences
from tillwise.queries.spend import approx_monthly_receipts


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_trims_text_and_parses_numbers(spark):
    cases = {
        f"{WHITE_SPACE}-12{WHITE_SPACE}": (-12.0, -12),
        "+0.50": (0.5, None),
        "9" * 20: (1e20, None),
        **dict.fromkeys(
            ["\u200b1", "1\x1f", ".5", "1.", "1d", "1 2", "١", "NaN", "", " "],
            (None, None),
        ),
    }
    parsed_df = spark.createDataFrame(
        [(text,) for text in cases], "text string"
    ).select(trimmed("text"), parse_decimal("text"), parse_integer("text"))
    assert_rows_equal(
        parsed_df,
        [(text.strip(WHITE_SPACE), *numbers) for text, numbers in cases.items()],
    )


def test_formats_and_rounds_numbers(spark):
    format_cases = {
        0.0: "0",
        100.0: "100",
        -2.5: "-2.5",
        1e-7: "0.0000001",
        1e20: "100000000000000000000",
    }
    assert list(
        spark.range(1)
        .select(*(format_decimal(lit(number)) for number in format_cases))
        .first()
    ) == [*format_cases.values()]
    rounding_cases = {
        0.125: 0.12,
        0.135: 0.14,
        (0.1 + 0.2) / 20: 0.02,
        1.0050000000000001: 1.0,
        1.005001: 1.01,
    }
    assert list(
        spark.range(1)
        .select(*(round_half_even(lit(number)) for number in rounding_cases))
        .first()
    ) == [*rounding_cases.values()]


def test_distributions_match_reference(spark):
    cases_df = spark.createDataFrame(
        [(x, dof) for x in (0.0, 0.3, 2.5, 9.0) for dof in (1, 2, 3, 4, 17, 900)],
        "x double, df int",
    )
    actual_df = cases_df.select(
        distributions.t_two_sided("-x", "df"),
        distributions.f_tail("x", "5", "df"),
        distributions.chi_square_tail("x", "least(df, 20)"),
        distributions.normal_cdf("-x"),
        *(distributions.t_critical(level, "df") for level in (0.8, 0.95, 0.99)),
    )
    for (x, dof), row in zip(cases_df.collect(), actual_df.collect()):
        p_values = (
            brute_force.t_two_sided_p_value(x, dof),
            brute_force.f_survival(x, 5, dof),
            brute_force.chi_square_survival(x, min(dof, 20)),
        )
        critical_values = (
            brute_force.t_critical(level, dof) for level in (0.8, 0.95, 0.99)
        )
        assert_rows_equal(
            [row], [(*p_values, NormalDist().cdf(-x), *critical_values)], 1e-11
        )


@pytest.mark.parametrize("df", [10**7, 10**8, 10**13])
def test_t_distribution_converges_to_normal(spark, df):
    actual = spark.range(1).select(
        distributions.t_two_sided("1.5", str(df)),
        distributions.t_critical(0.95, str(df)),
    )
    assert_rows_equal(
        actual, [(2 * NormalDist().cdf(-1.5), NormalDist().inv_cdf(0.975))], 5 / df
    )


def test_exact_quantiles_handle_extreme_skewed_and_non_finite_values(spark):
    rng = np.random.default_rng(3)
    columns = {
        "wide": rng.choice([-1, 1], 2001) * 10 ** rng.uniform(-300, 300, 2001),
        "narrow": 1e9 + rng.uniform(0, 1, 2001) ** 9,
        "hot": np.where(rng.uniform(size=2001) < 0.6, 0.0, rng.normal(size=2001)),
        "gappy": rng.choice([math.nan, math.inf, -math.inf, 1.0, 2.0, 5e-324], 2001),
    }
    df = spark.createDataFrame(
        np.column_stack(list(columns.values())).tolist(), list(columns)
    )
    probabilities = [0, 0.0153, 0.25, 0.5, 0.9857, 1]
    actual = exact_quantiles(
        df.selectExpr("*", "double(NULL) AS empty"), [*columns, "empty"], probabilities
    )
    assert actual.pop("empty") == [None] * 6
    for name, values in columns.items():
        sorted_values = [
            Fraction(value) for value in np.sort(values[np.isfinite(values)])
        ]
        ranks = [Fraction(str(p)) * (len(sorted_values) - 1) for p in probabilities]
        expected = [
            float(
                sorted_values[math.floor(rank)] * (1 - rank % 1)
                + sorted_values[math.ceil(rank)] * (rank % 1)
            )
            for rank in ranks
        ]
        assert actual[name] == pytest.approx(expected, rel=1e-14, abs=0)


def test_rank_lookup_is_exact_for_integers_beyond_double_precision(spark):
    ranked = RankedColumns(spark.range(2**62, 2**62 + 9000), ["id"])
    assert ranked.values_at([("id", 0), ("id", 4321)]) == {
        ("id", 0): 2**62,
        ("id", 4321): 2**62 + 4321,
    }


def test_grouped_median(spark):
    rng = np.random.default_rng(4)
    values = [-7.0, 0.0, 5.0, 5.0000001, 5.0000002, 10.0, 1e12]
    rows = [
        (int(rng.integers(150)), float(rng.choice(values)), int(rng.integers(1, 4)))
        for _ in range(600)
    ]
    groups = group_by_key(
        (row for row in rows for _ in range(row[2])),
        lambda row: row[0],
        lambda row: row[1],
    )
    actual_df = grouped_median(
        spark.createDataFrame([*rows, (1, None, 9)], "k int, v double, n long"),
        ["k"],
        "v",
        "n",
    )
    assert_rows_equal(
        actual_df,
        [(key, median(group_values)) for key, group_values in groups.items()],
        0,
    )


def test_positions_are_consecutive_across_range_partitions(spark):
    numbered_rows = with_position(
        spark.range(5000).selectExpr("id", "least(id % 9, 2) AS hot"), desc("hot"), "id"
    ).collect()
    assert [
        row.position
        for row in sorted(numbered_rows, key=lambda row: (-row.hot, row.id))
    ] == list(range(1, 5001))
    assert with_position(spark.range(0), "id").isEmpty()


def test_duplicates_are_numbered_consecutively_across_blocks(spark):
    numbered_df = with_copy_number(
        spark.range(100).selectExpr("if(id < 95, NULL, id) AS value"),
        copies_per_task=10,
    )
    assert_rows_equal(
        numbered_df,
        [(None, copy_number) for copy_number in range(95)]
        + [(value, 0) for value in range(95, 100)],
    )


def test_durbin_watson_handles_partition_and_batch_boundaries(spark):
    residuals_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 4) AS serial", "round(sin(id / 9), 1) AS residual"
    )
    residuals = np.array(
        [
            row.residual
            for row in residuals_df.orderBy(
                asc_nulls_last("serial"), "residual"
            ).collect()
        ]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        actual_df = model_checks.durbin_watson(residuals_df, asc_nulls_last("serial"))
        assert_rows_equal(
            actual_df,
            [(np.square(np.diff(residuals)).sum() / (residuals @ residuals),)],
        )


def test_histogram_handles_constant_and_empty_input(spark):
    constant_df = spark.range(4).selectExpr("2d AS x")
    assert_rows_equal(
        model_checks.histogram(constant_df, "x", 3),
        [(1, 2.0, 2.0, 4), (2, 2.0, 2.0, 0), (3, 2.0, 2.0, 0)],
    )
    assert_rows_equal(
        model_checks.histogram(spark.range(4), "id", 3),
        [(1, 0.0, 1.0, 2), (2, 1.0, 2.0, 1), (3, 2.0, 3.0, 1)],
    )
    assert model_checks.histogram(constant_df.limit(0), "x").isEmpty()


def test_constant_column_has_no_outliers(spark):
    capped_df = cleaning.cap_outliers(
        spark.range(7).selectExpr("0.1d AS x"), ["x"], cleaning.OutlierRule("zscore")
    )
    assert Counter(capped_df.collect()) == {(0.1, False): 7}


def test_approx_outlier_fences_are_within_rank_error(spark, data_dir):
    for row in approx_outlier_fences(spark, data_dir).collect():
        values = np.array(
            [
                t[row.column_name]
                for t in stated(data_dir, "finite_transactions")
                if t[row.column_name] is not None
            ]
        )
        assert row.n_values == len(values) and row.upper_fence == pytest.approx(
            2.5 * row.q3 - 1.5 * row.q1
        )
        for name, p in FENCE_QUANTILES.items():
            assert (values < row[name]).sum() <= (p + 0.0002) * len(values) + 1
            assert (values <= row[name]).sum() >= (p - 0.0002) * len(values) - 1


def test_receipt_estimates_are_within_tolerance_at_every_aggregation_level(
    spark, data_dir
):
    facts = [
        fact
        for fact in stated(data_dir, "outlet_facts")
        if fact.shop_name and fact.month_year
    ]
    cube_rows = [
        (outlet, month_year, f.receipt_no)
        for f in facts
        for outlet in (f.shop_name, "")
        for month_year in (f.month_year, "")
    ]
    receipts_by_key = group_by_key(cube_rows, lambda row: row[:2], lambda row: row[2])
    rows = approx_monthly_receipts(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(receipts)) for key, receipts in receipts_by_key.items()],
    )
    assert all(
        row.approx_receipts
        == pytest.approx(len(set(receipts_by_key[row[:2]])), rel=0.03)
        for row in rows
    )


def test_receipt_estimates_ignore_duplicates_and_row_order(spark):
    month_expr = "add_months('2024-01-01', int(id % 7)) AS month_start"
    facts_df = spark.range(60000).selectExpr(
        "string(id % 40) AS outlet_name", month_expr, "string(id) AS receipt_no"
    )
    baseline_df, duplicated_df = (
        estimate_distinct_receipts(build_receipt_sketches(df))
        for df in (facts_df, facts_df.union(facts_df).repartition(5))
    )
    assert_rows_equal(
        baseline_df.drop("n_facts"), duplicated_df.drop("n_facts").collect()
    )
    assert all(
        row.approx_receipts == pytest.approx(row.n_facts, rel=0.03)
        for row in baseline_df.collect()
    )
