"""Pack documents into training sequences in order, choosing cut points by dynamic programming.

A sequence may end at a document boundary, at a sentence boundary or, with a higher penalty, inside a long sentence.
The cuts minimise padding plus penalties. The corpus is split into segments of a few megabytes, each packed optimally
in its own task, which adds at most one partially filled sequence per segment.
"""

import os
from collections import deque
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
)

from tillwise.errors import MissingInputError
from tillwise.llm.corpus import IDENTITY_COLUMNS, identity_columns, text_or_empty
from tillwise.llm.numbering import repeat_rows, with_preceding_sum
from tillwise.llm.tokens import Encoder
from tillwise.session import apply_defaults, repartition_for_compute

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEGMENT_BYTES = 4 * 2**20
# Fixed overhead added to each document's text size, which bounds the number of documents per segment.
DOCUMENT_BYTES = 64
# Sentences longer than this many tokens get additional candidate cuts at this interval.
FORCED_CUT_EVERY = 64

PIECE_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and cut penalties measured in padding tokens."""

    capacity: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    forced_penalty: int = 96


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    config: PackingConfig = PackingConfig(),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Tokenize each document, append `config.end_id`, and pack the token ids into sequences.

    Returns one row per document piece: `doc_id`, `copy`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` in the sequence, and the `ids` as little-endian unsigned 32-bit integers.
    Sequence ids increase in document order but are not consecutive. The result does not depend on the partitioning.

    A null or empty text produces only the end id. Rows with the same id and text are all packed and are distinguished
    by `copy`. All second copies follow all first copies, like a second epoch. Different texts with the same id are
    ordered by hash. A null id sorts as the largest possible id and stays null in the output. Texts are never truncated
    or split across segments. Other input columns are ignored, and empty input produces empty output.

    `tokenizer_file` is the path of a `tokenizers` file on the driver. It defaults to a file in `$TOKENIZER_DIR`.
    """
    spark = apply_defaults(docs.sparkSession)
    texts = docs.select(
        *identity_columns(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    segmented = _assign_segments(texts, segment_bytes).join(
        texts.dropDuplicates(IDENTITY_COLUMNS), IDENTITY_COLUMNS
    )
    tokenizer_json = Path(tokenizer_file or _default_tokenizer_path()).read_text(
        "utf-8"
    )
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def pack_group(segment: pa.Table) -> pa.Table:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        return _pack_segment(segment, tokenizer_broadcast.value["encoder"], config)

    return (
        repartition_for_compute(segmented, "segment")
        .groupBy("segment")
        .applyInArrow(pack_group, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, unpadded `length`, and piece `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "length",
        col("pieces.offset").alias("offsets"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the minimum-cost cuts, at most `capacity` apart, including the first and last positions.

    Ending a sequence at j after one that ended at i costs capacity - (positions[j] - positions[i]) + penalties[j].
    The position terms telescope along a path, so each step takes the lowest-cost predecessor within `capacity` and
    adds the capacity and the penalty. A monotonic queue tracks this sliding-window minimum, giving linear time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for end in range(1, len(positions)):
        position = positions[end]
        while queue[0][1] < position - capacity:
            queue.popleft()
        cost, _, predecessors[end] = queue[0]
        cost += capacity + penalties[end]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, end))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _assign_segments(texts: DataFrame, segment_bytes: int) -> DataFrame:
    """Assign each document copy to a segment based on its cumulative byte offset."""
    doc_sizes = texts.groupBy(
        *IDENTITY_COLUMNS,
        (octet_length("text").cast("long") + DOCUMENT_BYTES).alias("bytes"),
    ).count()
    copies = with_preceding_sum(
        repeat_rows(doc_sizes, "count"), "bytes", ["copy", *IDENTITY_COLUMNS]
    )
    return copies.selectExpr(
        *IDENTITY_COLUMNS, "copy", f"total_before div {segment_bytes} AS segment"
    )


def _pack_segment(
    segment: pa.Table, encoder: Encoder, config: PackingConfig
) -> pa.Table:
    segment = segment.sort_by(
        [(name, "ascending") for name in ("copy", *IDENTITY_COLUMNS)]
    )
    token_ids, text_ends = encoder.encode(segment["text"].combine_chunks())
    pa.default_memory_pool().release_unused()
    token_ids = np.insert(token_ids, text_ends, config.end_id).astype("<u4", copy=False)
    doc_offsets = np.append(0, text_ends + np.arange(1, len(segment) + 1))
    positions, penalties = _get_candidate_cuts(
        doc_offsets, np.isin(token_ids, encoder.sentence_ends), config
    )
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.capacity)
    )

    piece_offsets = np.union1d(cuts, doc_offsets)
    piece_starts = piece_offsets[:-1]
    doc_index, sequence_index = (
        np.searchsorted(bounds, piece_starts, side="right") - 1
        for bounds in (doc_offsets, cuts)
    )
    return pa.table(
        {
            "doc_id": segment["doc_id"].take(doc_index),
            "copy": segment["copy"].take(doc_index),
            "start": piece_starts - doc_offsets[doc_index],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_index],
            "sequence_id": (segment["segment"][0].as_py() << 32) + sequence_index,
            "offset": piece_starts - cuts[sequence_index],
            "ids": pa.array(
                [piece.tobytes() for piece in np.split(token_ids, piece_starts[1:])],
                pa.binary(),
            ),
        }
    )


def _get_candidate_cuts(
    doc_offsets: np.ndarray, is_sentence_end: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a sequence may end and the penalty for each."""
    is_boundary = np.append(True, is_sentence_end)
    is_boundary[doc_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    stride = min(FORCED_CUT_EVERY, config.capacity)
    cut_counts = np.append(-(-np.diff(boundaries) // stride), 1)
    index_in_sentence = np.arange(cut_counts.sum()) - np.repeat(
        np.cumsum(cut_counts) - cut_counts, cut_counts
    )
    positions = np.repeat(boundaries, cut_counts) + stride * index_in_sentence
    penalties = np.where(
        index_in_sentence > 0, config.forced_penalty, config.sentence_penalty
    )
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions, penalties
