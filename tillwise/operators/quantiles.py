"""Exact quantiles without Spark's `percentile`, which buffers all of a group's values in one task."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwise.functions import quote_identifier

BINS_PER_DOUBLING = 64
BINS_PER_REFINEMENT = 4096
BANDS_PER_DOUBLING = 16384


class _Bin(NamedTuple):
    """A histogram bin with `size` values of a column from `low` to `high`; `below` counts the values under `low`."""

    column: str
    low: float
    high: float
    size: int
    below: int


def _log_bin_sql(value: str, bins_per_doubling: int) -> str:
    """Return SQL for a monotonically non-decreasing log-scale bin index. No double has a log2 below -1100."""
    return f"if({value} = 0, 0, bigint(signum({value}) * floor((log2(abs({value})) + 1100) * {bins_per_doubling})))"


def _sql_literal(value: float) -> str:
    return f"({value}L)" if isinstance(value, int) else f"({value!r}d)"


class RankedColumns:
    """Finds the value at any rank among the finite values of numeric columns.

    The first pass builds a log-scale histogram. Each later pass splits only the bins containing a requested rank,
    until each has one distinct value: two passes for monetary amounts, at most six for arbitrary doubles. The data
    is never sorted, and shuffle and collect sizes are bounded by the number of bins rather than rows.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        dtypes = {
            column: "bigint" if dict(df.dtypes)[column] == "bigint" else "double"
            for column in columns
        }
        self._df = df.selectExpr(
            *(
                f"{dtype}({quote_identifier(column)}) AS {quote_identifier(column)}"
                for column, dtype in dtypes.items()
            )
        )
        self._kinds = dtypes
        root_bins = [_Bin(column, -math.inf, math.inf, 0, 0) for column in columns]
        self._bins = self._split(root_bins)

    def count(self, column: str) -> int:
        return sum(bin_.size for bin_ in self._bins if bin_.column == column)

    def values_at(
        self, ranks: Sequence[tuple[str, int]]
    ) -> dict[tuple[str, int], float]:
        """Return the value at each (column, rank). Ranks are 0-based."""
        while True:
            bins_by_rank = {
                (column, rank): self._holder(column, rank) for column, rank in ranks
            }
            bins_to_split = {
                bin_ for bin_ in bins_by_rank.values() if bin_.low < bin_.high
            }
            if not bins_to_split:
                return {key: bin_.low for key, bin_ in bins_by_rank.items()}
            self._bins = [
                bin_ for bin_ in self._bins if bin_ not in bins_to_split
            ] + self._split(sorted(bins_to_split))

    def _holder(self, column: str, rank: int) -> _Bin:
        return next(
            bin_
            for bin_ in self._bins
            if bin_.column == column and 0 <= rank - bin_.below < bin_.size
        )

    def _split(self, parents: list[_Bin]) -> list[_Bin]:
        predicates, struct_exprs = zip(
            *(self._entry(index, parent) for index, parent in enumerate(parents))
        )
        binned = self._df.filter(" OR ".join(predicates)).selectExpr(
            f"inline(array({', '.join(struct_exprs)}))"
        )
        bounds = (
            expr(f"{agg}(as_{dtype}) AS {agg}_{dtype}")
            for agg in ("min", "max")
            for dtype in ("bigint", "double")
        )
        rows = (
            binned.filter("inside")
            .groupBy("parent", "bin")
            .agg(F.count("*").alias("size"), *bounds)
            .collect()
        )
        rank_offsets = [parent.below for parent in parents]
        children = []
        for row in sorted(rows, key=lambda row: (row.parent, row.bin)):
            column = parents[row.parent].column
            dtype = self._kinds[column]
            children.append(
                _Bin(
                    column,
                    row[f"min_{dtype}"],
                    row[f"max_{dtype}"],
                    row.size,
                    rank_offsets[row.parent],
                )
            )
            rank_offsets[row.parent] += row.size
        return children

    def _entry(self, parent_index: int, parent: _Bin) -> tuple[str, str]:
        value = quote_identifier(parent.column)
        if math.isinf(parent.high):
            predicate = f"abs(double({value})) < double('inf')"
            child_bin = _log_bin_sql(f"double({value})", BINS_PER_DOUBLING)
        else:
            low = _sql_literal(parent.low)
            high = _sql_literal(parent.high)
            predicate = f"{value} BETWEEN {low} AND {high}"
            child_bin = (
                f"floor(({value} - {low}) / ({high} - {low}) * {BINS_PER_REFINEMENT})"
            )
        bigint_value = (
            value if self._kinds[parent.column] == "bigint" else "bigint(NULL)"
        )
        fields = f"{parent_index} AS parent, {predicate} AS inside, if({predicate}, {child_bin}, NULL) AS bin"
        return (
            predicate,
            f"struct({fields}, {bigint_value} AS as_bigint, double({value}) AS as_double)",
        )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return linearly interpolated quantiles of each column's finite values, or None values if it has none."""
    ranked = RankedColumns(df, columns)
    counts = {column: ranked.count(column) for column in columns}
    # Use fractions so that integer positions stay exact and their quantiles equal the value at that rank.
    exact_probabilities = [Fraction(p).limit_denominator(10**9) for p in probabilities]
    positions = {
        column: [p * (n - 1) for p in exact_probabilities]
        for column, n in counts.items()
        if n
    }
    ranks = [
        (column, round_func(position))
        for column in positions
        for position in positions[column]
        for round_func in (math.floor, math.ceil)
    ]
    values = ranked.values_at(ranks)

    def interpolate(column: str, position: float) -> float:
        low = values[column, math.floor(position)]
        high = values[column, math.ceil(position)]
        return low + (high - low) * float(position % 1)

    return {
        column: (
            [interpolate(column, position) for position in positions[column]]
            if n
            else [None] * len(probabilities)
        )
        for column, n in counts.items()
    }


def grouped_median(
    value_counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute the exact `median` per key from values and their frequencies (`weight`).

    Weights are summed into narrow log-scale bands, whose count is bounded by the range of doubles. Only the
    rows in the one or two bands containing the median are then sorted.
    """
    value_counts = value_counts.filter(f"abs({value}) < double('inf')").selectExpr(
        *keys,
        f"{value} AS value",
        f"{weight} AS weight",
        f"{_log_bin_sql(value, BANDS_PER_DOUBLING)} AS band",
    )
    key_window = Window.partitionBy(*keys)
    contains_median = "before <= n DIV 2 AND before + weight > (n - 1) DIV 2"

    def sum_preceding_weights(window: Window) -> Column:
        return F.sum("weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("weight")

    bands = value_counts.groupBy(*keys, "band").agg(F.sum("weight").alias("weight"))
    bands = bands.withColumns(
        {
            "before": sum_preceding_weights(key_window.orderBy("band")),
            "n": F.sum("weight").over(key_window),
        }
    )
    candidates = value_counts.join(
        bands.filter(contains_median).drop("weight"), [*keys, "band"]
    )
    candidates = candidates.withColumn(
        "before",
        col("before")
        + sum_preceding_weights(Window.partitionBy(*keys, "band").orderBy("value")),
    )
    return (
        candidates.filter(contains_median)
        .groupBy(*keys)
        .agg(expr("min(value) / 2 + max(value) / 2 AS median"))
    )
