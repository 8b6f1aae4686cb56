"""Skew handling for prefix joins: spread the comparisons for a hot token across many tasks.

Templated lines, such as log lines, have no rare words, so thousands of them share each prefix token. Such a token is
small in bytes but expensive to join, so adaptive query execution does not split it. Instead, its lines are salted
into bands on each side of the join, and each pair of bands becomes a separate join key. Any two lines that share the
token are still paired once.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, expr, sequence, when

from tillwise.session import get_shuffle_partition_count

LINES_PER_BAND = 2000
# Number of hot tokens to split per task. Any other token accounts for less than 1/N of a task's work.
SPLIT_TOKENS_PER_TASK = 16

# Bit flags in a posting's `roles`, indicating which sides of the join it is on.
PROBES, INDEXED = 1, 2


def has_role(role: int) -> Column:
    return col("roles").bitwiseAND(role) != 0


@dataclass(frozen=True)
class TokenGrid:
    """The number of bands (salt buckets) on the probe side and the index side for each hot 32-bit token."""

    probe_bands: Mapping[int, int]
    index_bands: Mapping[int, int]

    @classmethod
    def fitted_to(cls, postings_df: DataFrame) -> "TokenGrid":
        """Size the grid from postings: one row per `token` per indexed line, with `probes` set if it also probes."""
        n_tasks = get_shuffle_partition_count(postings_df.sparkSession)
        counts_df = postings_df.groupBy("token").agg(
            count_if("probes").alias("probes"), F.count("*").alias("indexed")
        )
        hot_tokens_df = counts_df.filter(f"indexed > {LINES_PER_BAND}").orderBy(
            expr("(probes + 1d) * indexed").desc(), "token"
        )
        top_tokens = hot_tokens_df.take(SPLIT_TOKENS_PER_TASK * n_tasks)

        def compute_band_counts(side: str) -> dict[int, int]:
            target_counts = {
                row.token: min(max(row[side] / LINES_PER_BAND, 1), n_tasks)
                for row in top_tokens
            }
            return {
                token: 2 ** math.ceil(math.log2(count))
                for token, count in target_counts.items()
            }

        return cls(compute_band_counts("probes"), compute_band_counts("indexed"))

    def tiled(self, postings_df: DataFrame) -> DataFrame:
        """Replicate each posting to every band pair in which it has `roles`, salting its `token` with that pair.

        A line probes along one row of the grid and is indexed along one column, with both roles at the intersection.
        Its bands are derived from its `key`, so the assignment is deterministic across task retries.
        """
        if not self.probe_bands:
            return postings_df
        banded_df = postings_df.withColumns(
            {
                "rows": _get_band_count(self.probe_bands),
                "columns": _get_band_count(self.index_bands),
            }
        )
        first_step = when(has_role(INDEXED), 1 - col("rows")).otherwise(0)
        last_step = when(has_role(PROBES), col("columns") - 1).otherwise(0)
        steps = explode_outer(
            when(expr("rows * columns > 1"), sequence(first_step, last_step))
        )
        row_expr = "pmod(key % rows + least(step, 0), rows)"
        column_expr = "pmod(key % columns + greatest(step, 0), columns)"
        salted_columns = {
            "token": expr(
                f"if(step IS NULL, token, hash(token, {row_expr}, {column_expr}))"
            ),
            "roles": expr(
                f"roles & ~CASE WHEN step < 0 THEN {PROBES} WHEN step > 0 THEN {INDEXED} ELSE 0 END"
            ),
        }
        return (
            banded_df.withColumn("step", steps)
            .withColumns(salted_columns)
            .select(*postings_df.columns)
        )


def _get_band_count(band_counts: Mapping[int, int]) -> Column:
    """Return a column with each token's band count, defaulting to 1.

    Counts are powers of two, so this takes only a few set lookups regardless of the number of hot tokens.
    """
    tokens_by_count = defaultdict(list)
    for token, count in band_counts.items():
        tokens_by_count[count].append(str(token))
    cases = (
        f"WHEN token IN ({', '.join(tokens)}) THEN {count}L"
        for count, tokens in tokens_by_count.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1L END")
