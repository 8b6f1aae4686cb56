"""Prefix sums and row replication that avoid processing a whole table or a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, spark_partition_id

from tillwise.session import stage

REPEATS_PER_TASK = 50_000


def with_preceding_sum(
    df: DataFrame, value_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add `total_before`, the exclusive prefix sum of `value_col` within each group. `order_by` must have no ties.

    Rows are range-partitioned and materialized so that their partition ids stay stable. Each partition then computes a
    local prefix sum, offset by the total of the preceding partitions. The result does not depend on the partition
    boundaries.
    """
    partitioned = stage(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_cols = [*within, "_range"]
    subtotals = partitioned.groupBy(*partition_cols).agg(F.sum(value_col).alias("_sum"))
    offset = F.sum("_sum").over(
        Window.partitionBy(*within or [lit(0)]).orderBy("_range")
    ) - col("_sum")
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    ) - col(value_col)
    with_offsets = partitioned.join(
        subtotals.select(*partition_cols, offset.alias("_start")), partition_cols
    )
    return with_offsets.select(
        *df.columns, (col("_start") + local_sum).alias("total_before")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, adding a zero-based `copy` index. Large counts are split across tasks."""
    block_starts = sequence(
        lit(0).cast("long"), col(count_col) - 1, lit(REPEATS_PER_TASK)
    )
    blocks = (
        df.filter(col(count_col) > 0)
        .withColumn("_first", explode(block_starts))
        .repartition(*df.columns, "_first")
    )
    copy_indices = sequence(
        "_first", least(col("_first") + REPEATS_PER_TASK, col(count_col)) - 1
    )
    return blocks.select(*df.columns, explode(copy_indices).alias("copy"))
