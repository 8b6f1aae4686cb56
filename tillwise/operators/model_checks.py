"""Regression diagnostics: coefficient tests, goodness of fit, residual checks and cross-validation errors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, pmod, xxhash64

from tillwise.functions.distributions import (
    SIGNIFICANCE_LEVEL,
    f_tail,
    t_critical,
    t_two_sided,
)
from tillwise.functions.numbers import round_for_display
from tillwise.operators.ordering import with_copy_number

MIN_OBSERVATIONS = 10
COEFFICIENT_COLUMNS = (
    "feature",
    "coef",
    "std_err",
    "t_stat",
    "p_value",
    "ci_lower",
    "ci_upper",
    "significant",
)
FIT_COLUMNS = ("r_squared", "adj_r_squared", "f_statistic", "f_pvalue", "aic", "bic")
CV_COLUMNS = ("cv_rmse_mean", "cv_rmse_std", "cv_mae_mean", "cv_r2_mean")


def with_t_tests(estimates: DataFrame, level: float = 0.95) -> DataFrame:
    """Add the t statistic, p-value, significance flag and confidence interval from `coef`, `std_err` and `df`."""
    with_stats = estimates.selectExpr(
        "*", "try_divide(coef, std_err) AS t_stat"
    ).withColumns(
        {
            "p_value": t_two_sided("t_stat", "df"),
            "margin": t_critical(level, "df") * col("std_err"),
        }
    )
    with_intervals = with_stats.selectExpr(
        "*",
        "coef - margin AS ci_lower",
        "coef + margin AS ci_upper",
        f"p_value < {SIGNIFICANCE_LEVEL}d AS significant",
    )
    return with_intervals.withColumn("p_value", round_for_display("p_value", 10)).drop(
        "margin"
    )


def with_fit_statistics(models: DataFrame) -> DataFrame:
    """Add `FIT_COLUMNS` from `n_obs`, `n_terms` and the sums of squares `sse` and `sst`; null where undefined."""
    deviance = "n_obs * (ln(2 * pi() * sse / n_obs) + 1)"
    return models.selectExpr(
        "*",
        "1 - try_divide(sse, sst) AS r_squared",
        "1 - try_divide(sse * (n_obs - 1), sst * (n_obs - n_terms)) AS adj_r_squared",
        "try_divide(greatest(sst - sse, 0d) * (n_obs - n_terms), sse * (n_terms - 1)) AS f_statistic",
        f"{deviance} + 2 * n_terms AS aic",
        f"{deviance} + ln(n_obs) * n_terms AS bic",
    ).withColumn("f_pvalue", f_tail("f_statistic", "n_terms - 1", "n_obs - n_terms"))


def significant_predictors() -> Column:
    """Return an aggregate expression listing significant predictors with their signs, e.g. `area+, age-`."""
    predictors_sql = "collect_list(if(significant AND feature != 'const', struct(feature, coef), NULL))"
    return expr(
        f"array_join(transform(sort_array({predictors_sql}), p -> p.feature || if(p.coef > 0, '+', '-')), ', ')"
    )


def is_uncorrelated(dw_column: str) -> Column:
    return expr(f"{dw_column} > 1.5d AND {dw_column} < 2.5d")


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary = None
    for batch in batches:
        residuals = batch["residual"].to_numpy()
        if summary is None:
            first = residuals[0]
            summary = {
                "range": batch["range"][0].as_py(),
                "first": first,
                "last": first,
                "steps": 0.0,
                "squares": 0.0,
            }
        summary["steps"] += np.square(np.diff(residuals, prepend=summary["last"])).sum()
        summary["squares"] += (np.square(residuals) * batch["count"].to_numpy()).sum()
        summary["last"] = residuals[-1]
    if summary:
        yield pa.RecordBatch.from_pylist([summary])


def durbin_watson(residuals: DataFrame, *order: Column | str) -> DataFrame:
    """Return the Durbin-Watson statistic (`dw_stat`, one row) in the given order, breaking ties by `residual`.

    Each sorted range partition is summed separately, then the differences across partition boundaries are added.
    Duplicate rows have a difference of zero, so they are collapsed to counts before sorting to avoid partition skew.
    """
    order = (*order, "residual")
    row_counts = residuals.groupBy(*residuals.columns).count()
    partitioned = row_counts.repartitionByRange(*order).sortWithinPartitions(*order)
    summaries = partitioned.selectExpr(
        "spark_partition_id() AS range", "residual", "count"
    ).mapInArrow(
        _summarise_partition,
        "range bigint, first double, last double, steps double, squares double",
    )
    with_boundary_diffs = summaries.selectExpr(
        "*", "coalesce(first - lag(last) OVER (ORDER BY range), 0d) AS seam"
    )
    return with_boundary_diffs.selectExpr(
        "try_divide(sum(steps + seam * seam), sum(squares)) AS dw_stat"
    )


def with_folds(df: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """Add a hash-based `fold`, stable across runs and partitionings. Duplicate rows are assigned independently."""
    row_hash = xxhash64(lit(seed), *df.columns, "copy_no")
    return (
        with_copy_number(df)
        .withColumn("fold", pmod(row_hash, lit(folds)).cast("int"))
        .drop("copy_no")
    )


def compute_cv_errors(
    predictions: DataFrame, target: str, keys: Sequence[str] = (), folds: int = 3
) -> DataFrame:
    """Compute `CV_COLUMNS` from `fold` and out-of-fold `predicted` values; null unless every fold has predictions."""
    per_fold = predictions.groupBy(*keys, "fold").agg(
        expr(f"avg(pow({target} - predicted, 2)) AS mse"),
        expr(f"avg(abs({target} - predicted)) AS mae"),
        expr(f"if(min({target}) < max({target}), var_pop({target}), NULL) AS variance"),
    )
    return per_fold.groupBy(*keys).agg(
        expr(f"if(count(mse) = {folds}, avg(sqrt(mse)), NULL) AS cv_rmse_mean"),
        expr(f"if(count(mse) = {folds}, stddev_pop(sqrt(mse)), NULL) AS cv_rmse_std"),
        expr(f"if(count(mse) = {folds}, avg(mae), NULL) AS cv_mae_mean"),
        expr(
            f"if(count(mse + variance) = {folds}, avg(1 - try_divide(mse, variance)), NULL) AS cv_r2_mean"
        ),
    )


def histogram(df: DataFrame, column: str, bins: int = 15) -> DataFrame:
    """Count rows in equal-width, right-closed bins from a column's minimum to its maximum, including empty bins."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    edges = [] if low is None else np.linspace(low, high, bins + 1).tolist()
    bin_no_sql = " + ".join(
        ["1", *(f"int({column} > {edge!r}d)" for edge in edges[1:-1])]
    )
    counts = df.groupBy(expr(f"{bin_no_sql} AS bin_no")).count()
    edges_array = lit(edges).cast("array<double>")
    all_bins = df.sparkSession.range(1, max(len(edges), 1), numPartitions=1).selectExpr(
        "int(id) AS bin_no"
    )
    return all_bins.join(counts, "bin_no", "left").select(
        "bin_no",
        get(edges_array, col("bin_no") - 1).alias("lower_edge"),
        get(edges_array, "bin_no").alias("upper_edge"),
        expr("coalesce(count, 0) AS n_rows"),
    )
