"""Mix sources to target weights using balanced sampling of whole documents.

A source's target divided by its size is the expected number of copies of each of its documents. The integer part is
always included. The fractional part is an inclusion probability, sampled with the cube method so that both the word
count and the document count of the source match their expected values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tillwise.llm.corpus import text_digest, pack_row, text_or_empty
from tillwise.llm.cube import UNITS_PER_CHUNK, balanced_sample
from tillwise.llm.numbering import repeat_rows
from tillwise.llm.workspace import Workspace
from tillwise.operators.ordering import with_position
from tillwise.session import stage


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    units_per_chunk: int = UNITS_PER_CHUNK,
) -> DataFrame:
    """Compute the number of `copies` of each document to include in the mix.

    Allocates `budget` times the corpus word count across sources according to `weights` (`source`, `weight`). Each
    target is capped at `max_repeats` times the source's word count, and the excess is redistributed to the other
    sources. The result is deterministic for a given seed.

    Returns `document` (a key), `doc_id`, `source`, `size` in words, `rows`, `source_size`, `target` and `copies`.
    Rows with the same source, id and text are one document: `rows` is their count and `copies` is their combined total.
    A null source is treated like any other. Sources with no positive weight or no words contribute nothing.
    """
    word_count = regexp_count(text_or_empty(), lit(r"\S+")).cast("long")
    metadata = docs.select(
        _document_fingerprint(),
        "doc_id",
        "source",
        _stratum_key(),
        word_count.alias("size"),
    )
    with Workspace(docs.sparkSession) as workspace:
        unique_docs = workspace.store(
            metadata.groupBy(*metadata.columns).agg(count("*").alias("rows"))
        )
        sources = _with_target_word_counts(
            workspace.store(_sources_with_weights(unique_docs, weights)),
            budget,
            max_repeats,
        )
        expected_copies = col("rows") * coalesce(
            try_divide("target", "source_size"), lit(0.0)
        )
        sampling_units = unique_docs.join(sources, "stratum").withColumns(
            {
                "certain": floor(expected_copies),
                "probability": expected_copies - floor(expected_copies),
                "draw": xxhash64("document", lit(seed)),
            }
        )
        sample = balanced_sample(sampling_units, workspace, units_per_chunk)
        copies = (col("certain") + col("probability").cast("long")).alias("copies")
        return stage(
            sample.select(
                "document",
                "doc_id",
                "source",
                "size",
                "rows",
                "source_size",
                "target",
                copies,
            )
        )


def distribute_copies_to_rows(plan: DataFrame) -> DataFrame:
    """Expand the plan to one row per input row, splitting copies as evenly as possible across duplicates."""
    copies_per_row = expr("copies div rows + if(copy < copies % rows, 1, 0)")
    return (
        repeat_rows(plan, "rows")
        .withColumn("copies", copies_per_row)
        .drop("rows", "copy")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as planned, taking the remaining columns from one of its input rows."""
    unique_docs = docs.select(pack_row(), _document_fingerprint()).dropDuplicates(
        ["document"]
    )
    return (
        repeat_rows(plan.select("document", "copies"), "copies")
        .join(unique_docs, "document")
        .select("row.*")
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, ordered by code point with nulls last."""
    sources = with_position(
        docs.select("source").distinct(), col("source").asc_nulls_last()
    )
    return sources.select(
        "source",
        lit(list(weight_cycle))[(col("position") - 1) % len(weight_cycle)].alias(
            "weight"
        ),
    )


def _stratum_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("null")).alias(
        "stratum"
    )


def _document_fingerprint() -> Column:
    return text_digest(
        to_json(
            struct(_stratum_key(), "doc_id", xxhash64(text_or_empty()).alias("text"))
        )
    ).alias("document")


def _sources_with_weights(unique_docs: DataFrame, weights: DataFrame) -> DataFrame:
    aggregations = expr("sum(size * rows) AS source_size"), count("*").alias(
        "stratum_units"
    )
    # Sum as decimals so the total does not depend on row order.
    source_weights = weights.groupBy(_stratum_key()).agg(
        F.sum(col("weight").cast("decimal(28, 12)")).alias("weight")
    )
    sources = (
        unique_docs.groupBy("stratum")
        .agg(*aggregations)
        .join(source_weights, "stratum", "left")
    )
    return sources.withColumn("weight", greatest("weight", lit(0)))


def _with_target_word_counts(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    Increases the words per unit of weight until the budget is fully allocated or every weighted source is capped.
    """
    max_words = col("source_size") * max_repeats
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", least(weight * scale, max_words.cast("double"))
            ).drop("weight")
        scale = next_scale
