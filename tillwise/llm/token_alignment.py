"""Token alignment between two tokenizers, for transferring labels, logits or embeddings across vocabularies.

Side A is a byte-level tokenizer and side B a SentencePiece model. A text is split into *groups* at the byte offsets
where both have a token boundary. Every token of A is *linked* to every token of B in the same group.
"""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    is_valid_utf8,
    lit,
    sha2,
    when,
)

from tillwise.errors import MissingInputError
from tillwise.llm.corpus import text_or_empty
from tillwise.llm.key_figures import MAX_BROADCAST_KEYS, KeyMetricsLookup
from tillwise.llm.ragged import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_offsets,
    sum_by_key,
)
from tillwise.llm.token_spans import Aligner
from tillwise.session import apply_defaults, stage

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Two token ids are packed into one key, leaving the high bits for the document's index within a batch.
_TOKEN_ID_BITS = 22
_GROUPS_PER_BATCH = 100_000
_SEPARATORS = (",", "|", ";", "")


def align_documents(
    docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None
) -> DataFrame:
    """Return one row per input row, with `doc_id` and the text's ordered `groups` of token ids `a` and `b`.

    A is given the text with a leading space; B is given the plain text and adds the space itself. Neither adds special
    tokens. A text has no groups if it is null, empty or invalid UTF-8, or if either side's tokens do not decode back
    to it. Texts are never truncated, null and duplicate ids pass through, and other columns are not read.

    Both tokenizer files are read on the driver. They default to files in `$TOKENIZER_DIR`.
    """
    file_contents = (
        _resolve_tokenizer_path(byte_level_file, BYTE_LEVEL_TOKENIZER).read_text(
            "utf-8"
        ),
        _resolve_tokenizer_path(piece_file, PIECE_MODEL).read_bytes(),
    )
    broadcast_state = apply_defaults(docs.sparkSession).sparkContext.broadcast(
        {"files": file_contents}
    )

    @arrow_udf("array<struct<a: array<int>, b: array<int>>>")
    def align(texts: pa.Array) -> pa.Array:
        # Python workers reuse broadcast values across tasks, so storing the aligner here preserves its word cache.
        if "aligner" not in broadcast_state.value:
            broadcast_state.value["aligner"] = Aligner(*broadcast_state.value["files"])
        return broadcast_state.value["aligner"].groups(texts.cast(pa.binary()))

    text = text_or_empty()
    prefixed_text = when(
        (text != "") & is_valid_utf8(text), concat(lit(" "), text)
    ).otherwise("")
    return docs.select(
        col("doc_id").cast("long"), align(prefixed_text.cast("binary")).alias("groups")
    )


class CorpusLinks:
    """Corpus-wide token link statistics for the output of `align_documents`. Each row counts as one document."""

    def __init__(self, aligned_df: DataFrame):
        schema = "n_a long, n_b long, n_groups long, written string, keys array<long>, repeats array<long>"
        summary_df = aligned_df.select(
            "doc_id", arrow_udf(_summarise_alignments, schema)("groups").alias("about")
        )
        flattened_df = summary_df.select("doc_id", "about.*")
        fingerprint = when(col("n_groups") > 0, sha2("written", 256)).otherwise("")
        self._documents = stage(
            flattened_df.withColumn("fingerprint", fingerprint).drop("written")
        )

        key_counts_df = stage(
            self._documents.select(explode("keys").alias("key")).groupBy("key").count()
        )
        pairs_df = key_counts_df.selectExpr(
            "*",
            f"int(key >> {_TOKEN_ID_BITS}) AS a_id",
            f"int(key % {2**_TOKEN_ID_BITS}) AS b_id",
        )
        max_counts_df = pairs_df.groupBy("a_id").agg(F.max("count").alias("highest"))
        self._pairs = stage(pairs_df.join(max_counts_df, "a_id"))

    def pairs(self) -> DataFrame:
        """Return each linked (`a_id`, `b_id`) pair, its `n_documents`, and whether that is the maximum for `a_id`."""
        return self._pairs.selectExpr(
            "a_id", "b_id", "count AS n_documents", "count = highest AS is_best"
        )

    def documents(self, most_broadcast_pairs: int = MAX_BROADCAST_KEYS) -> DataFrame:
        """Return per-document `n_a`, `n_b`, `n_groups`, `n_links`, a group `fingerprint` and link frequency metrics.

        `n_best` counts the links whose pair has `is_best` set, including ties, and `count_sum` sums `n_documents` over
        all links. The fingerprint is the SHA-256 of the ids serialised as `a1,a2|b1;a3|b2,b3`, or an empty string if
        there are none.
        """
        metrics_df = self._pairs.selectExpr(
            "key",
            "count AS frequency",
            "1L AS n_links",
            "bigint(count = highest) AS n_best",
            "count AS count_sum",
        )
        lookup = KeyMetricsLookup(
            metrics_df, ["n_links", "n_best", "count_sum"], most_broadcast_pairs
        )
        sum_metrics = lookup.summing()

        @arrow_udf(lookup.partial_type)
        def compute_partial_sums(keys: pa.Array, counts: pa.Array) -> pa.Array:
            return sum_metrics(
                keys.flatten().to_numpy(),
                counts.flatten().to_numpy(),
                keys.value_lengths().to_numpy(),
            )

        partial_sums_df = self._documents.withColumn(
            "partial", compute_partial_sums("keys", "repeats")
        )
        return lookup.complete(partial_sums_df.drop("keys", "repeats"))


def _resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {default_name}"
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


class _AlignmentSide:
    """The flattened token ids of one side, with the group index of each token."""

    def __init__(self, ids: pa.ListArray):
        group_sizes = ids.value_lengths().to_numpy()
        self.ids = ids.flatten().to_numpy()
        self.offsets = lengths_to_offsets(group_sizes)
        self.groups = lengths_to_parent_indices(group_sizes)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate the ids within each group and return their group indices, ids and occurrence counts."""
        packed_keys, counts = np.unique(
            self.groups << _TOKEN_ID_BITS | self.ids, return_counts=True
        )
        return (
            packed_keys >> _TOKEN_ID_BITS,
            packed_keys & (2**_TOKEN_ID_BITS - 1),
            counts,
        )


def _summarise_alignments(documents: pa.Array) -> pa.Array:
    """Summarise each document's alignment, working in small batches to keep the intermediate arrays small."""
    n_ids = 1 + max(
        pc.max(side.flatten()).as_py() or 0 for side in documents.flatten().flatten()
    )
    id_strings = pa.array(np.arange(n_ids)).cast(pa.string())
    suffixed_ids = pa.concat_arrays(
        [
            pc.binary_join_element_wise(id_strings, separator, "")
            for separator in _SEPARATORS
        ]
    )
    batch_ids = np.cumsum(documents.value_lengths().to_numpy() + 1) // _GROUPS_PER_BATCH
    return pa.concat_arrays(
        [
            _summarise_alignment_batch(documents[start:end], suffixed_ids)
            for start, end in pairwise(run_offsets(batch_ids))
        ]
    )


def _summarise_alignment_batch(
    documents: pa.ListArray, suffixed_ids: pa.Array
) -> pa.StructArray:
    n_groups = documents.value_lengths().to_numpy().astype(np.int64)
    a, b = map(_AlignmentSide, documents.flatten().flatten())
    a_offsets, b_offsets = (
        side.offsets[lengths_to_offsets(n_groups)] for side in (a, b)
    )
    serialised = _serialise_groups(a, b, a_offsets + b_offsets, suffixed_ids)
    columns = [
        np.diff(a_offsets),
        np.diff(b_offsets),
        n_groups,
        serialised,
        *_count_links(a, b, n_groups),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_a", "n_b", "n_groups", "written", "keys", "repeats"]
    )


def _serialise_groups(
    a: _AlignmentSide,
    b: _AlignmentSide,
    document_offsets: np.ndarray,
    suffixed_ids: pa.Array,
) -> pa.Array:
    """Interleave both sides group by group, and format each id with its trailing separator."""
    ids, separator_indices = np.zeros((2, len(a.ids) + len(b.ids)), np.int32)
    ids[np.arange(len(a.ids)) + b.offsets[a.groups]] = a.ids
    ids[np.arange(len(b.ids)) + a.offsets[1:][b.groups]] = b.ids
    separator_indices[a.offsets[1:] + b.offsets[:-1] - 1] = _SEPARATORS.index("|")
    separator_indices[a.offsets[1:] + b.offsets[1:] - 1] = _SEPARATORS.index(";")
    separator_indices[document_offsets[document_offsets > 0] - 1] = _SEPARATORS.index(
        ""
    )
    return pc.binary_join(
        build_list_array(
            document_offsets,
            suffixed_ids.take(
                len(suffixed_ids) // len(_SEPARATORS) * separator_indices + ids
            ),
        ),
        "",
    )


def _count_links(
    a: _AlignmentSide, b: _AlignmentSide, n_groups: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each document's distinct pairs of linked ids, and the link count of each pair.

    Duplicate ids within a group are handled by multiplying counts instead of enumerating pairs, so the cost of a long
    run of one character is bounded by its token count.
    """
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
        a.distinct(),
        b.distinct(),
    )
    b_offsets = run_offsets(b_groups)
    fanout = np.diff(b_offsets)[a_groups]
    a_indices = lengths_to_parent_indices(fanout)
    b_indices = (
        np.arange(len(a_indices))
        + (b_offsets[a_groups] - lengths_to_offsets(fanout)[:-1])[a_indices]
    )
    a_keys = (
        lengths_to_parent_indices(n_groups)[a_groups] << _TOKEN_ID_BITS | a_ids
    ) << _TOKEN_ID_BITS
    keys, link_counts = sum_by_key(
        a_keys[a_indices] | b_ids[b_indices], a_counts[a_indices] * b_counts[b_indices]
    )
    offsets = np.searchsorted(keys, np.arange(len(n_groups) + 1) << 2 * _TOKEN_ID_BITS)
    return build_list_array(
        offsets, keys & (4**_TOKEN_ID_BITS - 1)
    ), build_list_array(offsets, link_counts)
