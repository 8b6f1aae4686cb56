"""Per-line sketches for the similarity join's filters, computed with built-in Spark functions or with NumPy.

- `size`: the number of distinct words in the line.
- `prefix`: the sorted tokens of its rarest words, one more than `prefix_length` requires. A token is a word's
  quantised log count in the whole corpus, its *level*, followed by some bits of its hash.
- `bits` and `upper_bits`: a 128-bit bitmap in which each word flips one bit, stored as the XOR of its two halves and
  the upper half.

Words are counted in a fixed-size hash table. Cell collisions overestimate word frequencies, and token collisions make
lines look more similar. Both add comparisons but never cause false negatives, since the filters are valid for any
global word ordering.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    least,
    lit,
    log2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
)

from tillwise.llm.corpus import split_on_whitespace, text_or_empty
from tillwise.llm.hashing import batch_word_hashes
from tillwise.session import get_shuffle_partition_count, tuned

# Two hashes that together identify a line's text.
LINE_KEY_COLUMNS = ["key", "tag"]

CELL_BITS = 18
HASH_BITS = 25
LEVEL_BITS = 6
LEVELS_PER_DOUBLING = 1.5
# `upper_bits` is null for lines with fewer distinct words than this.
WIDE_BITMAP_MIN_WORDS = 64
# Long lines saturate any bitmap, so each block of this many words adds one prefix token and one required match.
WORDS_PER_PREFIX_MATCH = 100
# Spark interprets higher-order array functions but generates code for unrolled expressions. Words are therefore
# processed in chunks of this size, the largest power of two whose generated code the JVM will still JIT-compile.
WORDS_PER_CHUNK = 16
# Each task emits a partial count for nearly every cell regardless of input size, so counting uses fewer tasks.
PARTITIONS_PER_COUNT_TASK = 8
# Keys that overflow Spark's fast aggregation hash map fall back to a much slower one. The vectorized map is smaller.
_CELL_AGGREGATION_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(CELL_BITS),
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}


def required_prefix_matches(size: Column) -> Column:
    """Return the number of prefix tokens that two lines of at least this size must share."""
    return 1 + floor(size / WORDS_PER_PREFIX_MATCH)


def prefix_length(size: Column, min_overlap: Fraction) -> Column:
    """Return the prefix length that includes `required_prefix_matches` shared words if `min_overlap` is reached."""
    max_unshared = floor(
        size
        * (min_overlap.denominator - min_overlap.numerator)
        / min_overlap.denominator
    )
    return (max_unshared + required_prefix_matches(size)).cast("int")


def min_token_for_count(count: int) -> int:
    """Return a lower bound on the token of any word that occurs more than `count` times in the corpus."""
    return math.floor(LEVELS_PER_DOUBLING * math.log2(count)) << HASH_BITS


def hash_line_words(lines: DataFrame) -> DataFrame:
    """Replace each `line` with the `hashes` of its distinct words."""
    distinct_words = array_except(split_on_whitespace(col("line")), lit([""]))
    return lines.withColumn(
        "hashes", transform(distinct_words, lambda word: F.hash(word))
    ).drop("line")


def sketch_with_spark(hashed_lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Build sketches from the output of `hash_line_words`, which is read twice. No Python runs on the executors.

    A word's count is the number of distinct lines containing it, which avoids tokenizing the texts a second time.
    """
    spark = hashed_lines.sparkSession
    n_tasks = max(
        get_shuffle_partition_count(spark) // PARTITIONS_PER_COUNT_TASK,
        2 * spark.sparkContext.defaultParallelism,
    )
    occurrences = (
        hashed_lines.select("hashes")
        .coalesce(n_tasks)
        .select(explode("hashes").alias("hash"))
    )
    with tuned(spark, _CELL_AGGREGATION_CONF):
        levels = _counts_to_levels(
            occurrences.groupBy(_cell_index(col("hash")).alias("cell")).count()
        )
    # All hashes in a cell share their top bits, so a single XOR replaces those bits with the level.
    top_bits = np.arange(2**CELL_BITS) >> (HASH_BITS + CELL_BITS - 32)
    # One byte per cell keeps the lookup table in the CPU cache.
    mask_table = (top_bits ^ np.frombuffer(levels, np.uint8)).astype(np.int8)
    # Use a scalar subquery: a literal would be printed in every query plan description, which the driver retains.
    xor_masks = spark.createDataFrame(pa.table({"changes": [mask_table]})).scalar()
    chunks = _sketch_chunks(hashed_lines, xor_masks).groupBy(
        *hashed_lines.drop("hashes").columns, "size"
    )
    size = col("size")
    tokens = sort_array(flatten(collect_list("tokens")))
    return chunks.agg(
        expr(f"bit_xor(bits) ^ (pmod(-size, {WORDS_PER_CHUNK}) & 1) AS bits"),
        when(size >= WIDE_BITMAP_MIN_WORDS, bit_xor("upper_bits")).alias("upper_bits"),
        F.slice(
            tokens, 1, least(prefix_length(size, threshold) + 1, size.cast("int"))
        ).alias("prefix"),
    )


def _cell_index(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, 32 - CELL_BITS)


def _sketch_chunks(hashed_lines: DataFrame, xor_masks: Column) -> DataFrame:
    """Return a row per chunk of a line's words, with its `tokens` and bitmaps. A hash's sign selects the bitmap half.

    Each padding slot in the last chunk gets the maximum token and flips the lowest bit of `bits`.
    """
    chunk_starts = hashed_lines.selectExpr(
        "*", f"explode(sequence(0, size(hashes) - 1, {WORDS_PER_CHUNK})) AS start"
    )
    hashes = [f"get(hashes, start | {offset})" for offset in range(WORDS_PER_CHUNK)]
    tokens = (
        shiftleft(col("changes")[_cell_index(word)], HASH_BITS).bitwiseXOR(word)
        for word in map(expr, hashes)
    )
    padded_hashes = [f"coalesce({word}, 0)" for word in hashes]
    chunk_cols = {
        "size": F.size("hashes").cast("long"),
        "tokens": array(*(coalesce(token, lit(2**31 - 1)) for token in tokens)),
        "bits": expr(" ^ ".join(f"shiftleft(1L, {word})" for word in padded_hashes)),
        "upper_bits": expr(
            " ^ ".join(
                f"(shiftleft(1L, {word}) & shiftright({word}, 31))"
                for word in padded_hashes
            )
        ),
    }
    return (
        chunk_starts.withColumn("changes", xor_masks)
        .withColumns(chunk_cols)
        .drop("hashes", "start", "changes")
    )


def sketch_with_numpy(
    docs: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add the sketch of each `line` with NumPy, which uses less CPU than Spark's interpreted array functions."""
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        _count_cells, "cell long, count long"
    )
    levels = np.frombuffer(
        _counts_to_levels(
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count"))
        ),
        np.uint8,
    )

    @arrow_udf("size long, prefix array<int>, bits long, upper_bits long")
    def sketch(batch: pa.Array) -> pa.Array:
        return _sketch_batch(batch, levels, threshold)

    return lines.withColumn("sketch", sketch("line")).select(*lines.columns, "sketch.*")


def _counts_to_levels(counts: DataFrame) -> bytes:
    """Quantise cell counts into levels and collect them as one byte per cell."""
    level = least(floor(LEVELS_PER_DOUBLING * log2("count")), lit(2**LEVEL_BITS - 1))
    packed_levels = counts.groupBy(col("cell") % 1024).agg(
        collect_list(col("cell") * 256 + level).alias("entries")
    )
    levels = bytearray(2**CELL_BITS)
    for row in packed_levels.collect():
        for entry in row.entries:
            levels[entry // 256] = entry % 256
    return bytes(levels)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (2**CELL_BITS - 1)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**CELL_BITS, np.int64)
    for batch in batches:
        counts += np.bincount(
            _cells(batch_word_hashes(batch[0])[0]), minlength=len(counts)
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _sketch_batch(lines: pa.Array, levels: np.ndarray, threshold: Fraction) -> pa.Array:
    """Sketch a batch of lines with a single sort by line, level and hash. Each line must contain at least one word."""
    hashes, counts = batch_word_hashes(lines)
    hash_bits = 64 - len(lines).bit_length() - LEVEL_BITS
    line_keys = np.arange(len(lines), dtype=np.uint64) << (LEVEL_BITS + hash_bits)
    level_keys = levels[_cells(hashes)].astype(np.uint64) << hash_bits
    keys = np.sort(
        np.repeat(line_keys, counts) | level_keys | hashes >> (64 - hash_bits)
    )
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    line_starts = np.searchsorted(keys, line_keys)
    sizes = np.diff(line_starts, append=len(keys))
    # Sort keys retain more hash bits in smaller batches. Only the token bits are stable across batches.
    tokens = (keys >> (hash_bits - HASH_BITS)) & (2 ** (LEVEL_BITS + HASH_BITS) - 1)

    max_unshared = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.minimum(
        max_unshared + 2 + sizes // WORDS_PER_PREFIX_MATCH, sizes
    )
    offsets = np.append(0, np.cumsum(prefix_lengths))
    prefix_tokens = tokens[
        np.repeat(line_starts - offsets[:-1], prefix_lengths) + np.arange(offsets[-1])
    ]

    bit_masks = 1 << (tokens & 63)
    bits, upper_bits = (
        np.bitwise_xor.reduceat(masks, line_starts).view(np.int64)
        for masks in (bit_masks, bit_masks * (tokens >> 6 & 1))
    )
    prefixes = pa.ListArray.from_arrays(offsets, prefix_tokens.astype(np.int32))
    columns = [
        sizes,
        prefixes,
        bits,
        pa.array(upper_bits, mask=sizes < WIDE_BITMAP_MIN_WORDS),
    ]
    return pa.StructArray.from_arrays(columns, ["size", "prefix", "bits", "upper_bits"])
