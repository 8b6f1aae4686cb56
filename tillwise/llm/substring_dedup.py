"""Exact substring deduplication: remove passages found in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions both land in it after the same
small shift (Burkhardt and Kärkkäinen, 2003). Two equal windows therefore share an *anchor*, a shorter word
n-gram that starts on the cover in both documents, regardless of alignment. Only anchors, about a fifth of the
positions, are hashed across the whole corpus. Each anchor shared by two documents is then expanded to the windows
that contain it, and those windows are grouped by content. Documents are never compared pairwise.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    pack_row,
    text_or_empty,
)
from tillwise.llm.hashing import (
    is_whitespace,
    random_odd_integers,
    ngram_hashes,
    word_hashes,
)
from tillwise.llm.workspace import Workspace
from tillwise.operators.skew import SAMPLE_FRACTION, find_hot_keys
from tillwise.session import stage

# Perfect difference sets by period: each non-zero residue is the difference of exactly one pair of members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# A longer period needs fewer anchors but shortens them, and short anchors produce more false positives.
MIN_ANCHOR_LENGTH_RATIO = 1 / 3


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, passes: int = 2
) -> DataFrame:
    """Remove every word in a sequence of `window` words that also occurs in a document with a smaller id.

    Returns every row, with the remaining text in `text` and the new columns `n_words`, `n_removed` and
    `removed_spans` (zero-based word positions, end exclusive). Windows are matched against the original input, using
    96-bit hashes. Whitespace following a removed word is also removed; all other whitespace is preserved.

    Null texts stay null. Duplicate passages within a document are kept, as are those between rows with the same id,
    since neither row is earlier. Duplicate rows get the same result. A null id is treated as the largest possible id.
    Texts are never truncated. Input columns named like the three new columns are overwritten, and all others are
    preserved. Empty input produces empty output.

    Anchors and windows are grouped in `passes` hash buckets, one bucket at a time. More passes use less disk.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word: {window}")
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if window - period + 1 >= math.ceil(window * MIN_ANCHOR_LENGTH_RATIO)
    )
    texts_df = docs.select(
        *identity_columns(), text_or_empty().cast("binary").alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        anchor_fn = partial(
            _compute_anchors, period, random_odd_integers(window - period + 1)
        )
        # Anchors of texts with the same id are merged, which only adds extra candidate windows.
        anchors_df = workspace.store(
            _flat_map_documents(
                texts_df.drop("variant"), anchor_fn, "position int, hash long"
            )
        )
        anchor_masks_df = stage(
            _build_duplicate_masks(anchors_df, ["hash"], lit(True), workspace, passes)
        )
    with Workspace(docs.sparkSession) as workspace:
        window_fn = partial(
            _get_candidate_windows,
            period,
            random_odd_integers(window),
            random_odd_integers(window, seed=1),
        )
        candidate_docs_df = texts_df.join(_disable_broadcast(anchor_masks_df), "order")
        windows_df = workspace.store(
            _flat_map_documents(
                candidate_docs_df, window_fn, "position int, hash long, tag int"
            )
        )
        window_masks_df = stage(
            _build_duplicate_masks(
                windows_df,
                ["hash", "tag"],
                F.expr("order > first_holder"),
                workspace,
                passes,
            )
        )
    joined_df = docs.select(pack_row(), *identity_columns()).join(
        _disable_broadcast(window_masks_df), IDENTITY_COLUMNS, "left"
    )
    return _apply_removal(
        joined_df.withColumn(
            "cut", _make_removal_udf(window)(col("row.text").cast("binary"), "masks")
        )
    )


def _disable_broadcast(masks: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Masks compress about 20x, so their stored size understates their memory footprint."""
    return masks.hint("merge")


def _get_identity_columns(df: DataFrame) -> list[str]:
    return [name for name in IDENTITY_COLUMNS if name in df.columns]


def _compute_anchors(
    period: int, weights: np.ndarray, text: bytes
) -> tuple[np.ndarray, ...]:
    hashes = ngram_hashes(word_hashes(text), weights)
    positions = (
        np.arange(0, len(hashes), period)[:, None] + DIFFERENCE_COVERS[period]
    ).ravel()
    positions = (
        positions[positions < len(hashes)] if len(hashes) >= period else positions[:0]
    )
    return positions.astype(np.int32), hashes[positions]


def _get_candidate_windows(
    period: int,
    weights: np.ndarray,
    tag_weights: np.ndarray,
    text: bytes,
    masks: list[dict],
) -> tuple[np.ndarray, ...]:
    """Return each window that contains a shared anchor (starts less than one period before it) exactly once."""
    hashed_words = word_hashes(text)
    anchor_positions = _masks_to_positions(masks)
    hashes = ngram_hashes(hashed_words, weights)
    tags = ngram_hashes(hashed_words, tag_weights) >> 32
    starts = np.arange(len(hashes))
    starts = starts[
        np.searchsorted(anchor_positions, starts + period)
        > np.searchsorted(anchor_positions, starts)
    ]
    return starts.astype(np.int32), hashes[starts], tags[starts].astype(np.int32)


def _flat_map_documents(
    texts_df: DataFrame, func: Callable[..., tuple[np.ndarray, ...]], schema: str
) -> DataFrame:
    """Call `func` on each document's non-identity values and emit the returned arrays as rows with its identity."""
    id_columns = _get_identity_columns(texts_df)
    input_columns = [name for name in texts_df.columns if name not in id_columns]
    fields = [*(f"{name} long" for name in id_columns), *schema.split(", ")]
    output_columns = [field.split()[0] for field in fields]

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                func(*values)
                for values in zip(*(batch[name].to_pylist() for name in input_columns))
            ]
            row_counts = [len(columns[0]) for columns in results]
            id_arrays = [
                np.repeat(batch[name].to_numpy(), row_counts) for name in id_columns
            ]
            yield pa.record_batch(
                [*id_arrays, *map(np.concatenate, zip(*results))], names=output_columns
            )

    return texts_df.mapInArrow(flat_map_batches, ", ".join(fields))


def _build_duplicate_masks(
    ngrams_df: DataFrame,
    key_columns: list[str],
    condition: Column,
    workspace: Workspace,
    passes: int,
) -> DataFrame:
    """Build per-document `masks`, with a bit set for each n-gram that occurs under several ids and meets `condition`.

    `condition` may reference `first_holder`, the smallest of those ids.
    """
    id_columns = _get_identity_columns(ngrams_df)
    bucket_dfs = []
    duplicates_df = _with_doc_id_bounds(ngrams_df, key_columns, workspace).filter(
        "first_holder < last_holder"
    )
    for bucket in range(passes):
        bucket_df = duplicates_df.filter(pmod("hash", passes) == bucket)
        grouped = bucket_df.filter(condition).groupBy(
            *id_columns, shiftright("position", 6).alias("index")
        )
        bucket_dfs.append(
            workspace.store(
                grouped.agg(F.expr("bit_or(shiftleft(1L, position & 63)) AS bits"))
            )
        )
    masks_df = (
        reduce(DataFrame.union, bucket_dfs)
        .groupBy(*id_columns, "index")
        .agg(bit_or("bits").alias("bits"))
    )
    return masks_df.groupBy(*id_columns).agg(
        sort_array(collect_list(struct("index", "bits"))).alias("masks")
    )


def _with_doc_id_bounds(
    ngrams_df: DataFrame, key_columns: list[str], workspace: Workspace
) -> DataFrame:
    """Add `first_holder` and `last_holder`, the minimum and maximum document id for each n-gram.

    A single shuffle co-locates equal n-grams. Hot keys would cause skew, so they are salted, and their bounds are
    aggregated separately and broadcast. `find_hot_keys` limits their number by the task count, not the row count.
    """
    hot_keys = find_hot_keys(
        ngrams_df.sample(SAMPLE_FRACTION, seed=0),
        "hash",
        str(round(1 / SAMPLE_FRACTION)),
    )
    is_hot = col("hash").isin(list(hot_keys))
    bound_exprs = {"first_holder": F.min("order"), "last_holder": F.max("order")}
    salted_window = Window.partitionBy(
        *key_columns, when(is_hot, xxhash64("order", "position"))
    )
    bounds_df = ngrams_df.withColumns(
        {name: expr.over(salted_window) for name, expr in bound_exprs.items()}
    )
    if not hot_keys:
        return bounds_df
    hot_bounds_df = (
        ngrams_df.filter(is_hot)
        .groupBy(*key_columns)
        .agg(*(bound_exprs[name].alias(f"hot_{name}") for name in bound_exprs))
    )
    joined_df = bounds_df.join(
        broadcast(workspace.store(hot_bounds_df)), key_columns, "left"
    )
    return joined_df.select(
        *ngrams_df.columns,
        *(coalesce(f"hot_{name}", name).alias(name) for name in bound_exprs),
    )


def _masks_to_positions(masks: list[dict]) -> np.ndarray:
    bits = np.unpackbits(
        np.array([mask["bits"] for mask in masks], "<i8").view(np.uint8),
        bitorder="little",
    )
    mask_indices, bit_offsets = np.divmod(np.flatnonzero(bits), 64)
    return np.array([mask["index"] for mask in masks])[mask_indices] * 64 + bit_offsets


def _make_removal_udf(window: int) -> Callable[..., Column]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct(
        {"text": pa.binary(), "n_words": pa.int64(), "spans": pa.list_(span_type)}
    )

    @arrow_udf("text binary, n_words long, spans array<struct<start: long, end: long>>")
    def remove_windows_udf(texts: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_windows(text.as_py(), doc_masks.as_py(), window)
                for text, doc_masks in zip(texts, masks)
            ],
            result_type,
        )

    return remove_windows_udf


def _remove_windows(
    text: bytes | None, masks: list[dict] | None, window: int
) -> tuple[bytes | None, int, list]:
    """Remove the windows that start at the masked positions.

    Returns the remaining text (None if unchanged), the original word count and the removed spans.
    """
    if not masks:
        return None, len((text or b"").split()), []
    starts = _masks_to_positions(masks)
    gaps = np.flatnonzero(np.diff(starts) > window)
    spans = list(
        zip(
            starts[np.r_[0, gaps + 1]].tolist(),
            (starts[np.r_[gaps, -1]] + window).tolist(),
        )
    )
    is_space = is_whitespace(np.frombuffer(b" " + text, np.uint8))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_offsets[np.ravel(spans)], len(text)]
    return (
        b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        len(word_offsets) - 1,
        spans,
    )


def _apply_removal(df: DataFrame) -> DataFrame:
    updated_row = (
        col("row")
        .withField("text", coalesce(col("cut.text").cast("string"), "row.text"))
        .withField("n_words", col("cut.n_words"))
        .withField(
            "n_removed",
            F.expr(
                "aggregate(cut.spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
        .withField("removed_spans", col("cut.spans"))
    )
    return df.select(updated_row.alias("row")).select("row.*")
