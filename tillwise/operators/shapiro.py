"""Shapiro-Wilk normality test using Royston's approximation (1995, algorithm AS R94).

Small samples are tested as arrays within a single row. Large samples are never collected: their values are ranked
with a distributed sort, and W is computed from aggregates of their normal scores.
"""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillwise.functions.distributions import normal_cdf, normal_quantile
from tillwise.operators.ordering import with_copy_number, with_position
from tillwise.operators.skew import ROW_ID, skew_join
from tillwise.session import stage

# Royston's polynomial coefficients, constant term first: corrections to the two outermost weights, then the gamma,
# mean and log standard deviation that normalise W for 4 <= n <= 11 (polynomials in n) and n > 11 (in log n).
OUTER_WEIGHT_CORRECTIONS = (
    (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
SMALL_N_MEAN_COEFFS = (0.544, -0.39978, 0.025054, -0.0006714)
SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)
# Largest sample size for which Royston fitted these coefficients.
MAX_CALIBRATED_N = 5000


def compute_shapiro_weights(n: int) -> list[float]:
    """Return the Shapiro-Wilk weights for a sorted sample of size n. Their squares sum to 1."""
    scores = [
        NormalDist().inv_cdf((n - rank - 0.375) / (n + 0.25)) for rank in range(n // 2)
    ]
    norm = math.sqrt(2 * sum(score**2 for score in scores))
    corrections = OUTER_WEIGHT_CORRECTIONS[: (n > 3) + (n > 5)]
    outer_weights = [
        score / norm
        + sum(coeff * n ** (-power / 2) for power, coeff in enumerate(correction))
        for score, correction in zip(scores, corrections)
    ]
    inner_scores = scores[len(outer_weights) :]
    scale = math.sqrt(
        (0.5 - sum(weight**2 for weight in outer_weights))
        / sum(score**2 for score in inner_scores)
    )
    half_weights = outer_weights + [score * scale for score in inner_scores]
    return [-weight for weight in half_weights] + [0.0] * (n % 2) + half_weights[::-1]


def _polynomial_sql(coeffs: tuple[float, ...], x: str) -> str:
    return (
        "("
        + " + ".join(
            f"{coeff}d * pow({x}, {power})" for power, coeff in enumerate(coeffs)
        )
        + ")"
    )


def shapiro_wilk(samples: DataFrame, max_n: int) -> DataFrame:
    """Replace `sample`, a sorted array of 3 to `max_n` values, with `shapiro_stat` and `shapiro_p`."""
    keys = [column for column in samples.columns if column != "sample"]
    weights = ", ".join(
        f"array({', '.join(f'{w!r}d' for w in compute_shapiro_weights(n))})"
        for n in range(3, max_n + 1)
    )
    shifted = samples.selectExpr(
        *keys, "size(sample) AS n", "transform(sample, x -> x - sample[0]) AS sample"
    )
    sums = shifted.selectExpr(
        *keys,
        "n",
        f"aggregate(zip_with(sample, array({weights})[n - 3], (x, w) -> x * w), 0d, (sum, x) -> sum + x) AS weighted",
        """aggregate(sample, 0d, (sum, x) -> sum + x * x)
           - pow(aggregate(sample, 0d, (sum, x) -> sum + x), 2) / n AS squares""",
    )
    statistic = sums.selectExpr(
        "*", "if(squares > 0, least(weighted * weighted / squares, 1d), 1d) AS w"
    )
    return _with_p_value(statistic).select(*keys, "shapiro_stat", "shapiro_p")


def shapiro_wilk_by_ranks(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute `shapiro_stat` and `shapiro_p` per non-null key with at least six values, regardless of size or ties.

    W is always computed from all values. Above `MAX_CALIBRATED_N` its distribution is unknown, so the p-value comes
    from the Jarque-Bera test (1987) on skewness and kurtosis, whose chi-square approximation holds at those sizes.
    """
    values = with_copy_number(df.select(key_col, col(value_col).alias("x")).dropna())
    ranked = with_position(values, key_col, "x", "copy_no").withColumn(
        ROW_ID, col("position")
    )
    group_stats = ranked.groupBy(key_col).agg(
        expr("count(*) AS n"),
        expr("min(position) AS first"),
        expr("avg(x) AS mean"),
        expr("if(min(x) < max(x), count(*) * var_pop(x), 0d) AS squares"),
        expr(
            "count(*) * (pow(skewness(x), 2) / 6 + pow(kurtosis(x), 2) / 24) AS jarque_bera"
        ),
    )
    group_stats = stage(group_stats.filter("n >= 6"))
    # The weights are antisymmetric: the rank from the nearer end (`depth`) sets the score, and the half sets the sign.
    with_depth = skew_join(ranked, group_stats, key_col).selectExpr(
        key_col,
        "n",
        "least(position - first + 1, first + n - position) AS depth",
        "sign(2 * (position - first) + 1 - n) * (x - mean) AS y",
    )
    scored = with_depth.withColumn(
        "score", -normal_quantile("(depth - 0.375d) / (n + 0.25d)")
    )
    sums = scored.groupBy(key_col).agg(
        expr("sum(if(depth > 2, score * score, 0d)) AS inner_squares"),
        expr("sum(if(depth > 2, score * y, 0d)) AS inner_sum"),
        *(
            expr(f"max(if(depth = {depth}, score, 0d)) AS score{depth}")
            for depth in (1, 2)
        ),
        *(expr(f"sum(if(depth = {depth}, y, 0d)) AS range{depth}") for depth in (1, 2)),
    )
    norm = "sqrt(inner_squares + 2 * score1 * score1 + 2 * score2 * score2)"
    outer_weights = (
        f"score{depth} / {norm} + {_polynomial_sql(correction, '1 / sqrt(n)')} AS weight{depth}"
        for depth, correction in enumerate(OUTER_WEIGHT_CORRECTIONS, start=1)
    )
    scale = "sqrt((1 - 2 * weight1 * weight1 - 2 * weight2 * weight2) / inner_squares)"
    weighted_sum = f"weight1 * range1 + weight2 * range2 + {scale} * inner_sum"
    with_weights = sums.join(group_stats, key_col).selectExpr("*", *outer_weights)
    statistic = with_weights.selectExpr(
        "*", f"if(squares > 0, least(pow({weighted_sum}, 2) / squares, 1d), 1d) AS w"
    )
    p_value = f"if(n > {MAX_CALIBRATED_N} AND squares > 0, exp(-jarque_bera / 2), shapiro_p) AS shapiro_p"
    return _with_p_value(statistic).selectExpr(key_col, "shapiro_stat", p_value)


def _with_p_value(statistic: DataFrame) -> DataFrame:
    """Add `shapiro_stat` and `shapiro_p`, computed from the `n` and `w` columns."""
    small_n_sql = f"(-ln({_polynomial_sql(SMALL_N_GAMMA_COEFFS, 'n')} - ln(1 - w)) - {_polynomial_sql(SMALL_N_MEAN_COEFFS, 'n')})"
    large_n_sql = f"(ln(1 - w) - {_polynomial_sql(LARGE_N_MEAN_COEFFS, 'ln(n)')})"
    normalised = statistic.selectExpr(
        "*",
        f"""if(n <= 11, {small_n_sql} / exp({_polynomial_sql(SMALL_N_LOG_STD_COEFFS, "n")}),
                        {large_n_sql} / exp({_polynomial_sql(LARGE_N_LOG_STD_COEFFS, "ln(n)")})) AS z""",
    )
    p_value = (
        when(expr("w = 1"), 1.0)
        .when(
            expr("n = 3"), expr("greatest(6 / pi() * (asin(sqrt(w)) - pi() / 3), 0d)")
        )
        .otherwise(coalesce(normal_cdf("-z"), lit(0.0)))
    )
    return normalised.withColumns({"shapiro_stat": col("w"), "shapiro_p": p_value})
