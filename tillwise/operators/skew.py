"""Skew-aware joins for keys with too many rows for a single task.

Adaptive query execution (AQE) detects skew by compressed partition size. It misses duplicate rows, which compress
very well, and it cannot split the right side of a left join. This module detects and salts hot keys explicitly.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    grouping,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwise.session import (
    run_concurrently,
    estimate_size_bytes,
    get_shuffle_partition_count,
)

# Each join side is notionally split into this many slices per task, with at least `MIN_SLICES` in total. A key is hot
# if its rows fill a slice, so the slice count also bounds the number of keys collected to the driver.
SLICES_PER_TASK = 4
MIN_SLICES = 1000
MIN_HOT_KEY_ROWS = 2000

# Fraction of rows sampled to detect hot keys. The join itself always uses all rows.
SAMPLE_FRACTION = 0.01

# Maximum number of key hashes or Bloom filter words (8 bytes each) broadcast to prefilter the other side of a join.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BLOOM_BITS_PER_KEY = 4

ROW_ID = "_row_id"

# Maps each hot key to the number of salt buckets its rows are distributed across.
SaltCounts = Mapping[str | int | None, int]
DataFrameTransform = Callable[[DataFrame], DataFrame]


def find_hot_keys(weighted_df: DataFrame, key: str, rows: str) -> SaltCounts:
    """Return the salt count of each hot key. `rows` is a SQL expression for how many rows each input row represents."""
    max_salts = SLICES_PER_TASK * get_shuffle_partition_count(weighted_df.sparkSession)
    n_slices = max(max_salts, MIN_SLICES)
    key_sizes = weighted_df.rollup(key).agg(
        expr(f"sum({rows}) AS size"), grouping(key).alias("is_total")
    )
    top_sizes = (
        key_sizes.filter(f"size >= {MIN_HOT_KEY_ROWS}")
        .orderBy(desc("is_total"), desc("size"))
        .take(1 + n_slices)
    )
    slices_by_key = {
        row[key]: n_slices * row.size / top_sizes[0].size for row in top_sizes[1:]
    }
    return {
        value: min(2 ** math.ceil(math.log2(n + 1)), max_salts)
        for value, n in slices_by_key.items()
        if n >= 1
    }


def with_row_id(df: DataFrame) -> DataFrame:
    """Add `ROW_ID`, a hash of the source file name and row index, if `df` is read directly from Parquet.

    Salting calls this automatically. Call it explicitly before a union, which drops the file metadata.
    """
    if ROW_ID in df.columns:
        return df
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df
    if "row_index" not in df.select(metadata).schema[0].dataType.names:
        return df
    return df.withColumn(ROW_ID, xxhash64(metadata["file_name"], metadata["row_index"]))


def prefilter_by_join_keys(
    large_df: DataFrame, small_df: DataFrame, key: str, small_row_count: int
) -> DataFrame:
    """Drop most rows of `large_df` that have no match in `small_df`, before any shuffle.

    If `small_df` has too many rows to broadcast its keys, a fixed-size Bloom filter is broadcast instead.
    The false positive rate rises as the filter fills, but matching rows are never dropped.
    """
    key_hash = xxhash64(key)
    if small_row_count <= MAX_BROADCAST_KEYS:
        return large_df.join(
            broadcast(small_df.select(key_hash.alias("_wanted"))),
            key_hash == col("_wanted"),
            "left_semi",
        )
    # Blocked Bloom filter: all of a key's bits are in one 64-bit word, so a single lookup tests them.
    n_bits = min(
        max(round(64 * MAX_BROADCAST_KEYS / small_row_count * math.log(2)), 1),
        MAX_BLOOM_BITS_PER_KEY,
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash({seed}, `{key}`))" for seed in range(n_bits))
    )
    word_index = pmod(key_hash, MAX_BROADCAST_KEYS)
    bloom_filter = broadcast(
        small_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    return large_df.join(
        bloom_filter,
        (word_index == col("_word")) & (col("_bits").bitwiseAND(bitmask) == bitmask),
        "left_semi",
    )


def _identity(df: DataFrame) -> DataFrame:
    return df


def _sample_hot_keys(
    df: DataFrame, prepare: DataFrameTransform, key: str
) -> SaltCounts:
    return find_hot_keys(
        prepare(df.sample(SAMPLE_FRACTION, seed=0)),
        key,
        str(round(1 / SAMPLE_FRACTION)),
    )


def _will_be_broadcast(df: DataFrame) -> bool:
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgt]?)", threshold.lower()).groups()
    return estimate_size_bytes(df) <= int(number) * 1024 ** " kmgt".find(unit)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    prepare_left: DataFrameTransform = _identity,
    prepare_right: DataFrameTransform = _identity,
) -> DataFrame:
    """Perform an `inner` or `left` join, detecting and salting hot keys on both sides.

    Pass row-wise transforms as `prepare_left` and `prepare_right` so hot key detection runs them on the sample only.
    """
    sides = prepare_left(left), prepare_right(right)
    if _will_be_broadcast(sides[1]) or (
        how == "inner" and _will_be_broadcast(sides[0])
    ):
        return salted_join(*sides, key, how, {}, {})
    samplers = partial(_sample_hot_keys, left, prepare_left, key), partial(
        _sample_hot_keys, right, prepare_right, key
    )
    return salted_join(
        *sides, key, how, *run_concurrently(left.sparkSession, *samplers)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot_left: SaltCounts,
    hot_right: SaltCounts,
) -> DataFrame:
    """Join after salting each side's hot keys and replicating the other side's matching rows across the salts.

    The salt is derived from the row's position in its file. This spreads duplicate and adjacent rows, is deterministic
    across task retries, and preserves predicate pushdown. Rows without file metadata use a monotonically increasing ID.
    """
    hot_right = {value: n for value, n in hot_right.items() if value is not None}
    left = _replicate_across_salts(
        _with_salt(left, key, hot_left, "_left_salt"), key, hot_right, "_right_salt"
    )
    right = _replicate_across_salts(
        _with_salt(right, key, hot_right, "_right_salt"), key, hot_left, "_left_salt"
    )
    salt_cols = ["_left_salt"] * bool(hot_left) + ["_right_salt"] * bool(hot_right)
    if how == "inner" or not hot_right:
        return left.join(right, [key, *salt_cols], how).drop(*salt_cols)
    # The right side's hot keys always have a match, so drop left replicas that found none in their salt bucket.
    is_hot = col(key).isin(list(hot_right)).eqNullSafe(True)
    joined = left.join(right.withColumn("_matched", lit(True)), [key, *salt_cols], how)
    return joined.filter(col("_matched").isNotNull() | ~is_hot).drop(
        *salt_cols, "_matched"
    )


def _with_salt(df: DataFrame, key: str, hot: SaltCounts, salt_col: str) -> DataFrame:
    if hot:
        df = with_row_id(df)
        # A union with non-file rows leaves some IDs null. Spark optimises away the fallback if the ID is non-nullable.
        row_id = coalesce(
            col(ROW_ID) if ROW_ID in df.columns else lit(None),
            monotonically_increasing_id(),
        )
        df = df.withColumn(
            salt_col, pmod(xxhash64(row_id), _salt_count(key, hot)).cast("int")
        )
    return df.drop(ROW_ID)


def _replicate_across_salts(
    df: DataFrame, key: str, hot: SaltCounts, salt_col: str
) -> DataFrame:
    return (
        df.withColumn(salt_col, explode(sequence(lit(0), _salt_count(key, hot) - 1)))
        if hot
        else df
    )


def _salt_count(key: str, hot: SaltCounts) -> Column:
    """Return each row's salt count. There are few distinct counts, so a few set lookups cover any number of hot keys."""
    keys_by_count = defaultdict(list)
    for value, n in hot.items():
        keys_by_count[n].append(value)
    count_expr = when(col(key).isNull(), hot.get(None, 1))
    for n, values in keys_by_count.items():
        count_expr = count_expr.when(col(key).isin(values), n)
    return count_expr.otherwise(1)
