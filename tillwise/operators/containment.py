"""Substring containment join that avoids a cross join.

Each string is exploded into substrings of only the lengths present on the other side, which are then equi-joined to
that side. Every joined row is a true match, so the cost scales with the number of strings and matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, lower

from tillwise.operators.skew import skew_join
from tillwise.session import run_concurrently, stage


def containment_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-column DataFrames, returning the distinct pairs where either string contains or equals the other.

    Matching is case-insensitive and literal (no wildcards), and ignores word boundaries. Nulls never match.
    """
    (left_name,), (right_name,) = left.columns, right.columns
    left, right = run_concurrently(
        left.sparkSession, lambda: _with_join_key(left), lambda: _with_join_key(right)
    )
    pairs = _find_substring_matches(left, right).unionByName(
        _find_substring_matches(right, left)
    )
    return pairs.select(left_name, right_name).distinct()


def _with_join_key(df: DataFrame) -> DataFrame:
    return stage(df.dropna().distinct().withColumn("_key", lower(df.columns[0])))


def _find_substring_matches(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each text to the patterns it contains.

    Only distinct pattern lengths are collected to the driver, so their count is bounded by the longest pattern.
    """
    lengths = sorted(
        length for (length,) in patterns.select(F.length("_key")).distinct().collect()
    )

    def explode_substrings(df: DataFrame) -> DataFrame:
        with_lengths = df.withColumn(
            "_size", explode(lit(lengths).cast("array<int>"))
        ).filter("_size <= length(_key)")
        with_offsets = with_lengths.selectExpr(
            "*", "explode(sequence(1, length(_key) - _size + 1)) AS _start"
        )
        return with_offsets.withColumn(
            "_key", expr("substr(_key, _start, _size)")
        ).drop("_size", "_start")

    return skew_join(texts, patterns, "_key", prepare_left=explode_substrings)
