"""Corpus loading and column expressions shared by the operators."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillwise.session import apply_defaults

MAX_DOC_ID = 2**63 - 1

# Composite key that identifies documents even when ids are null or duplicated.
IDENTITY_COLUMNS = ["order", "variant"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text into words. Leading, trailing or consecutive whitespace produces empty strings.

    Splitting on a literal space is several times faster than using a regex, which few texts need.
    """
    has_rare_whitespace = reduce(or_, (text.contains(char) for char in "\t\v\f\r"))
    without_line_feeds = replace(text, lit("\n"), lit(" "))
    normalised = when(has_rare_whitespace, regexp_replace(text, r"\s", " ")).otherwise(
        without_line_feeds
    )
    return split(normalised, " ")


def words(text: Column) -> Column:
    return array_remove(split_on_whitespace(text), "")


def has_word(text: Column) -> Column:
    """Check whether the text contains a word. For most texts, the first character short-circuits the regex."""
    return (text >= "!") | text.rlike(r"\S")


def text_digest(text: Column) -> Column:
    """Return a 16-byte SHA-256 prefix of the text, long enough to make collisions negligible."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def doc_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("order")


def identity_columns() -> list[Column]:
    """Build the identity columns. A null id has the same sort key as `MAX_DOC_ID`, so `variant` also hashes a null flag."""
    return [
        doc_sort_key(),
        xxhash64(text_or_empty(), when(col("doc_id").isNull(), True)).alias("variant"),
    ]


def is_held_out(modulus: int) -> Column:
    """Flag about one in `modulus` documents as held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % modulus).eqNullSafe(1)


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once, even when it is used inside higher-order functions."""
    return transform(array(value), lambda x: body(x))[0]
