"""Shard documents with jump consistent hashing (Lamping and Veach, 2014).

A document's shard depends only on its id and the shard count, so no lookup table is needed. Growing from n to n + 1
shards moves 1 / (n + 1) of the documents, all into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, crc32, octet_length, xxhash64

from tillwise.llm.corpus import text_or_empty
from tillwise.llm.numbering import repeat_rows, with_preceding_sum

# Storage per record in addition to its text: an id and a length.
RECORD_OVERHEAD_BYTES = 16
# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key: its last pseudo-random forward jump below `num_shards`."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * np.uint64(_LCG_MULTIPLIER) + np.uint64(1)
        next_shards = np.floor(
            (shard_ids[active_indices] + 1.0)
            * (2.0**31 / ((keys >> np.uint64(33)) + 1.0))
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_id_column(num_shards: int) -> Column:
    """Return the zero-based shard id for `doc_id`. Rows with the same id share a shard, as do all null ids."""
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard: {num_shards}")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(xxhash64(col("doc_id").cast("long")))


def build_shard_manifest(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return `doc_id`, `size` in bytes, `text_crc32`, `shard` and `slot` for each input row.

    Slots are consecutive from 0 within each shard, ordered by id (nulls last), size and checksum. Duplicate rows get
    adjacent slots, and a null text is treated as empty. Texts are not shuffled, and slot numbering is distributed
    rather than run in a single task per shard.
    """
    record_counts = (
        docs.groupBy(*_slot_sort_columns())
        .count()
        .withColumn("shard", shard_id_column(num_shards))
    )
    with_offsets = with_preceding_sum(
        record_counts,
        "count",
        ["no_id", "doc_id", "size", "text_crc32"],
        within=["shard"],
    )
    expanded = repeat_rows(with_offsets, "count")
    return expanded.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "total_before + copy AS slot"
    )


def find_moved_documents(
    docs: DataFrame, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when resharding to `new_num_shards`, with their `shard` and `new_shard`."""
    return docs.withColumns(
        {
            "shard": shard_id_column(num_shards),
            "new_shard": shard_id_column(new_num_shards),
        }
    ).filter("shard != new_shard")


def write_shards(docs: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write the rows to a new directory as Parquet, partitioned by `shard=<n>`.

    Reading a shard's files in name order yields its rows in slot order. Texts are never truncated. An existing `shard`
    column is replaced, and empty input produces no shards.
    """
    sort_cols = [col("shard"), *_slot_sort_columns()]
    partitioned = docs.withColumn(
        "shard", shard_id_column(num_shards)
    ).repartitionByRange(*sort_cols)
    partitioned.sortWithinPartitions(*sort_cols).write.partitionBy("shard").parquet(
        output_dir
    )


def _slot_sort_columns() -> list[Column]:
    return [
        col("doc_id").isNull().alias("no_id"),
        col("doc_id"),
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    ]
