"""Monthly time series in long format: key columns, `month_start` and `value`, with one row per observed month.

Facts are aggregated by month upstream, so series length is bounded by the number of months regardless of input
row count. This bounds every window partition and array here and in downstream operators.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillwise.functions.numbers import round_half_even

Keys = Sequence[str]

PERIOD = 12
MIN_MONTHS = 6
SERIES_KEYS = ("series",)

# SQL predicates on the columns added by `with_positions`.
HAS_MIN_MONTHS = f"n_months >= {MIN_MONTHS}"
HAS_SEASONAL_HISTORY = f"(gapless AND n_months >= {2 * PERIOD})"


def over(keys: Keys, *extra_keys: str) -> str:
    """Return an unordered SQL window clause partitioned by the series keys and any `extra_keys`."""
    return (
        f"OVER (PARTITION BY {', '.join([*keys, *extra_keys])})"
        if keys or extra_keys
        else "OVER ()"
    )


def series_window_sql(keys: Keys, frame: str = "") -> str:
    """Return a SQL window clause partitioned by the series keys and ordered by month."""
    return f"{over(keys).removesuffix(')')} ORDER BY month_start {frame})"


def unpivot_to_series(monthly: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Unpivot columns of a monthly table into series keyed by `series`. Nulls are dropped as unobserved months."""
    stack_args = ", ".join(
        f"'{name}', double({column})" for name, column in columns.items()
    )
    stacked = monthly.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (series, value)", "month_start"
    )
    return stacked.dropna(subset="value")


def with_positions(series: DataFrame, keys: Keys) -> DataFrame:
    """Add a zero-based row `position` and the per-series `n_months`, `n_calendar_months` and `gapless` columns."""
    window = over(keys)
    month_span = (
        f"months_between(max(month_start) {window}, min(month_start) {window}) + 1"
    )
    return series.selectExpr(
        "*",
        f"row_number() {series_window_sql(keys)} - 1 AS position",
        f"int(count(*) {window}) AS n_months",
        f"bit_count(bit_or(shiftleft(1, month(month_start))) {window}) AS n_calendar_months",
        f"count(*) {window} = {month_span} AS gapless",
    )


def percent_change(column: str, keys: Keys = ()) -> Column:
    """Return the percent change from the previous observed month; null for the first month and after a zero."""
    return round_half_even(
        expr(
            f"100 * (try_divide({column}, lag({column}) {series_window_sql(keys)}) - 1)"
        )
    )


def moving_average(column: str, keys: Keys = (), months: int = 3) -> Column:
    """Return the trailing mean over up to `months` observed months, including the current one."""
    return round_half_even(
        expr(f"avg({column}) {series_window_sql(keys, f'ROWS {months - 1} PRECEDING')}")
    )


def add_missing_months(series: DataFrame, keys: Keys) -> DataFrame:
    """Add a row with null values for each missing month between a series' first and last observations."""
    months_to_next = f"coalesce(int(months_between(lead(month_start) {series_window_sql(keys)}, month_start)), 1)"
    filled = series.selectExpr("*", f"{months_to_next} AS reach").selectExpr(
        "*", "explode(sequence(0, reach - 1)) AS ahead"
    )
    value_exprs = (
        f"if(ahead = 0, {name}, NULL) AS {name}"
        for name in series.columns
        if name not in (*keys, "month_start")
    )
    return filled.selectExpr(
        *keys, "add_months(month_start, ahead) AS month_start", *value_exprs
    )


def collect_in_month_order(column: str) -> Column:
    """Return an aggregate expression that collects a column into an array ordered by month."""
    return expr(f"sort_array(collect_list(struct(month_start, {column} AS item))).item")


def apply_series_kernel(
    series: DataFrame,
    keys: Keys,
    kernel: Callable[[pd.DataFrame], pd.DataFrame],
    result_schema: str,
) -> DataFrame:
    """Return one row per series (keys, `first_month`, `n_months`, `values`) plus the columns computed by `kernel`.

    The kernel receives batches of thousands of series so that it can vectorise across them.
    """
    collected = series.groupBy(*keys).agg(
        expr("min(month_start) AS first_month"),
        expr("int(count(*)) AS n_months"),
        collect_in_month_order("value").alias("values"),
    )

    def append_kernel_columns(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        return (batch.join(kernel(batch)) for batch in batches)

    return collected.mapInPandas(
        append_kernel_columns,
        StructType([*collected.schema, *StructType.fromDDL(result_schema)]),
    )
