"""Approximate aggregations for dashboards and for cleaning very large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
)

from tillwise.functions import quote_identifier
from tillwise.functions.dates import format_month_label
from tillwise.functions.numbers import finite_or_null
from tillwise.functions.text import normalise_name
from tillwise.operators import filter_without_pushdown

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches stay in a compact sparse form.
SKETCH_PRECISION = 14

FENCE_QUANTILES = {
    "p_low": 0.015,
    "q1": 0.25,
    "median_value": 0.5,
    "q3": 0.75,
    "p_high": 0.985,
}


def build_receipt_sketches(
    facts: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Return the fact count and a HyperLogLog sketch of receipt numbers per outlet and month."""
    normalised = facts.withColumn("outlet_name", normalise_name("outlet_name"))
    grouped = filter_without_pushdown(
        normalised, "outlet_name != '' AND month_start IS NOT NULL"
    ).groupBy("outlet_name", "month_start")
    sketches = grouped.agg(
        count("*").alias("n_facts"),
        hll_sketch_agg("receipt_no", precision).alias("receipts"),
    )
    return sketches.withColumn("month_year", format_month_label("month_start"))


def estimate_distinct_receipts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct receipts per outlet and month, per outlet, per month and overall, from any subset of sketches.

    Subtotal rows have an empty string in each rolled-up dimension.
    """
    cubed = sketches.cube("outlet_name", "month_year").agg(
        F.sum("n_facts").alias("n_facts"), hll_union_agg("receipts").alias("receipts")
    )
    # A self-union forces the estimate to use only the registers, making it independent of insertion order.
    estimate = hll_sketch_estimate(hll_union("receipts", "receipts"))
    return (
        cubed.withColumn("approx_receipts", estimate)
        .drop("receipts")
        .fillna("", ["outlet_name", "month_year"])
    )


def compute_approx_fences(
    df: DataFrame, columns: Sequence[str], k: float = 1.5, accuracy: int = 10_000
) -> DataFrame:
    """Compute each column's approximate quantiles and IQR fences in one pass. Rank error is at most n / `accuracy`."""

    def summarise_column(column: str):
        values = finite_or_null(quote_identifier(column))
        estimates = percentile_approx(
            values.cast("double"), list(FENCE_QUANTILES.values()), accuracy
        )
        return struct(
            lit(column).alias("column_name"),
            count(values).alias("n_values"),
            estimates.alias("q"),
        )

    summaries = df.agg(
        array(*map(summarise_column, columns)).alias("summaries")
    ).selectExpr("inline(summaries)")
    quantile_exprs = (
        f"q[{index}] AS {name}" for index, name in enumerate(FENCE_QUANTILES)
    )
    return summaries.selectExpr("column_name", "n_values", *quantile_exprs).selectExpr(
        "*",
        f"q1 - {k}d * (q3 - q1) AS lower_fence",
        f"q3 + {k}d * (q3 - q1) AS upper_fence",
    )
