"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized as Parquet before the next begins, so losing an
executor recomputes at most one stage. A stage's files are deleted as soon as the next result is written. All stages but
the last preserve their input schema, including extra columns. Texts are never truncated, and an empty input produces an
empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from tillwise.llm import mixing
from tillwise.llm.corpus import has_word, read_table
from tillwise.llm.jaccard_join import drop_near_duplicates
from tillwise.llm.line_dedup import remove_similar_lines
from tillwise.llm.packing import pack_documents
from tillwise.llm.quality import drop_low_quality
from tillwise.llm.queries import SOURCE_WEIGHTS
from tillwise.operators import filter_without_pushdown
from tillwise.session import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rows are evaluated independently."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and update `n_chars`.

    A document is dropped if this removes all its words. Null and empty texts are kept, and duplicate rows get the same
    result.
    """
    cleaned_df = remove_similar_lines(
        docs.select("doc_id", "text", _pack_non_text_columns())
    )
    cleaned_df = cleaned_df.withColumn(
        "stays", has_word(col("text")) | (col("n_removed_lines") == 0)
    )
    row_struct = col("others").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row_struct = row_struct.withField("n_chars", length("text").cast("long"))
    return (
        filter_without_pushdown(cleaned_df, "stays")
        .select(row_struct.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and one copy of any duplicate rows.

    Null ids sort last. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source, including null, reaches its target."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the segments with their ids. Null text is treated as empty."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, transform = STAGES[n_stages - 1]
        return stage_result(
            spark, lambda: transform(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _pack_non_text_columns() -> Column:
    """Pack the row into a struct with its text blanked, so the operator's columns cannot overwrite input columns."""
    return struct("*").withField("text", lit("")).alias("others")
