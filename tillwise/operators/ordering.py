"""Order-dependent operations that avoid processing a whole table or a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tillwise.session import checkpoint

COPIES_PER_TASK = 100_000


def with_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add `position`, a 1-based global row number in the given order.

    Rows are range-partitioned, sorted and checkpointed, which keeps partition assignment stable. A row's position is
    its index in the partition plus the sizes of all preceding partitions; only per-partition statistics are collected.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = checkpoint(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    stats_df = partitioned.groupBy("_range").agg(count("*"), F.min("_id"))
    # With a single partition, IDs are consecutive from 0, so there is no need to collect its size.
    partition_stats = (
        sorted(stats_df.collect()) if partitioned.rdd.getNumPartitions() > 1 else []
    )
    offsets = [1] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    for (partition_id, _, first_id), start in zip(
        partition_stats, accumulate((size for _, size, _ in partition_stats), initial=1)
    ):
        offsets[partition_id] = start - first_id
    position = expr(
        f"_id + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.withColumn("position", position).drop("_range", "_id")


def top_k_rows(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the first `k` rows in the given order, with their `position`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str = "row_no"
) -> DataFrame:
    """Return the row with the lowest `order` for each key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, min_by, order)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str = "row_no"
) -> DataFrame:
    """Return the row with the highest `order` for each key."""
    return _deduplicate_by_key(df, keys, max_by, order)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func, order: Column | str
) -> DataFrame:
    values = struct(*(column for column in df.columns if column not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, order).alias("chosen"))
        .select(*keys, "chosen.*")
    )


def with_copy_number(
    df: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Add `copy_no`, a deterministic 0-based index that distinguishes duplicate rows.

    Duplicates are counted and then exploded in blocks, so even a row with billions of duplicates is
    spread over many tasks. Only the blocks after the first are shuffled again.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    blocks = row_counts.withColumn(
        "_first", expr(f"explode(sequence(0L, _copies - 1, {copies_per_task}L))")
    )
    copy_no = expr(
        f"explode(sequence(_first, least(_first + {copies_per_task}, _copies) - 1))"
    )
    overflow_blocks = blocks.filter(
        f"_copies > {copies_per_task} AND _first > 0"
    ).repartition(*df.columns, "_first")
    return (
        row_counts.selectExpr("*", "0L AS _first")
        .union(overflow_blocks)
        .select(*df.columns, copy_no.alias("copy_no"))
    )
