"""Missing value and outlier handling."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, lit, stddev_pop, when

from tillwise.functions import quote_identifier
from tillwise.functions.numbers import finite_or_null, is_finite
from tillwise.functions.text import trimmed
from tillwise.operators.quantiles import exact_quantiles

Fences = dict[str, tuple[float, float]]

NUMBER_RULES = ("zero", "mean", "median", "drop_row")
TEXT_RULES = ("empty", "drop_row")
OUTLIER_METHODS = ("iqr", "zscore", "percentile")
OUTLIER_ACTIONS = ("cap", "drop_row")


def _check_choice(value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(f"{value!r} is not one of {', '.join(choices)}")


@dataclass(frozen=True)
class OutlierRule:
    """Settings for computing outlier fences and handling values strictly outside them.

    `threshold` is measured in interquartile ranges for `iqr`, population standard deviations for `zscore`,
    and percent in each tail for `percentile`.
    """

    method: str = "iqr"
    threshold: float = 1.5
    action: str = "cap"

    def __post_init__(self):
        _check_choice(self.method, OUTLIER_METHODS)
        _check_choice(self.action, OUTLIER_ACTIONS)
        if self.threshold < 0 or (self.method == "percentile" and self.threshold > 50):
            raise ValueError(f"{self.threshold} is no threshold for {self.method}")


@dataclass(frozen=True)
class CleaningRules:
    blank_numbers: str = "zero"
    blank_text: str = "empty"
    outliers: OutlierRule | None = None

    def __post_init__(self):
        _check_choice(self.blank_numbers, NUMBER_RULES)
        _check_choice(self.blank_text, TEXT_RULES)


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are null in every column. NaN is not treated as null."""
    return df.filter(
        " OR ".join(f"{quote_identifier(column)} IS NOT NULL" for column in df.columns)
    )


def fill_values(
    df: DataFrame, columns: Sequence[str], rule: str
) -> dict[str, float | None]:
    """Return the imputation value for each column: `zero`, or the `mean` or `median` of its finite values."""
    if rule == "zero" or not columns:
        return dict.fromkeys(columns, 0.0)
    if rule == "mean":
        return dict(
            zip(
                columns,
                df.agg(
                    *(
                        avg(finite_or_null(quote_identifier(column)))
                        for column in columns
                    )
                ).first(),
            )
        )
    return {
        column: median
        for column, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def fill_non_finite(column: str, fill_value: float | None) -> Column:
    return coalesce(finite_or_null(quote_identifier(column)), lit(fill_value))


def clean_numbers(
    df: DataFrame, columns: Sequence[str], rule: str = "zero"
) -> DataFrame:
    """Impute null, NaN and infinite values, or drop the rows that contain them."""
    _check_choice(rule, NUMBER_RULES)
    if rule == "drop_row":
        return filter_complete_cases(df, columns)
    return df.withColumns(
        {
            name: fill_non_finite(name, value)
            for name, value in fill_values(df, columns, rule).items()
        }
    )


def filter_complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all of the given columns are finite."""
    return df.filter(
        reduce(
            and_, (is_finite(quote_identifier(column)) for column in columns), lit(True)
        )
    )


def clean_text(df: DataFrame, columns: Sequence[str], rule: str = "empty") -> DataFrame:
    """Trim strings and replace nulls with empty strings, or drop rows with nulls and leave the rest untrimmed."""
    _check_choice(rule, TEXT_RULES)
    if rule == "drop_row":
        return df.dropna(subset=[quote_identifier(column) for column in columns])
    return df.withColumns(
        {
            column: coalesce(trimmed(quote_identifier(column)), lit(""))
            for column in columns
        }
    )


def compute_outlier_fences(
    df: DataFrame, columns: Sequence[str], rule: OutlierRule
) -> Fences:
    """Compute the exact lower and upper fences for each column that has finite values."""
    k = rule.threshold
    if rule.method == "zscore":
        values = [finite_or_null(quote_identifier(column)) for column in columns]
        stats = df.agg(
            *(array(avg(v), stddev_pop(v), F.min(v), F.max(v)) for v in values)
        ).first()
        return {
            column: (
                (low, high) if low == high else (mean - k * stddev, mean + k * stddev)
            )
            for column, (mean, stddev, low, high) in zip(columns, stats)
            if mean is not None
        }
    probabilities, multiplier = (
        ([0.25, 0.75], k) if rule.method == "iqr" else ([k / 100, 1 - k / 100], 0)
    )
    return {
        column: (low - multiplier * (high - low), high + multiplier * (high - low))
        for column, (low, high) in exact_quantiles(df, columns, probabilities).items()
        if low is not None
    }


def cap_outliers(df: DataFrame, columns: Sequence[str], rule: OutlierRule) -> DataFrame:
    """Clip outliers to the nearest fence and flag their rows in `is_outlier`. Non-finite values become null."""
    capped = {column: finite_or_null(quote_identifier(column)) for column in columns}
    outlier_conditions = []
    for column, (low, high) in compute_outlier_fences(df, columns, rule).items():
        value = capped[column]
        outlier_conditions.append((value < low) | (value > high))
        capped[column] = (
            when(value < low, low).when(value > high, high).otherwise(value)
        )
    return df.withColumns(
        {
            **capped,
            "is_outlier": coalesce(
                reduce(or_, outlier_conditions, lit(False)), lit(False)
            ),
        }
    )


def treat_outliers(
    df: DataFrame, columns: Sequence[str], rule: OutlierRule
) -> DataFrame:
    """Cap outliers or drop their rows according to `rule`. Fences are computed once, before any rows are dropped."""
    capped = cap_outliers(df, columns, rule)
    return (capped if rule.action == "cap" else capped.filter("NOT is_outlier")).drop(
        "is_outlier"
    )


def clean(
    df: DataFrame,
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
    rules: CleaningRules,
) -> DataFrame:
    """Handle missing numeric values, missing text and outliers, in that order."""
    df = clean_text(
        clean_numbers(df, numeric_columns, rules.blank_numbers),
        text_columns,
        rules.blank_text,
    )
    return (
        treat_outliers(df, numeric_columns, rules.outliers)
        if rules.outliers and numeric_columns
        else df
    )
