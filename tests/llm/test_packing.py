import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, write_corpus, generate_text
from tillwise.llm import packing, queries
from tillwise.llm.packing import (
    DEFAULT_TOKENIZER,
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tillwise.llm.tokens import Encoder


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_docs(docs, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in docs
    }


def assert_contiguous_packing(pieces, token_ids, capacity):
    """Assert that every document is packed contiguously and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    packed_lengths = defaultdict(int)
    for piece in pieces:
        doc_key = piece.doc_id, piece["copy"]
        assert (piece.offset, piece.start) == (
            sequence_lengths[piece.sequence_id],
            packed_lengths[doc_key],
        ) and piece.length > 0
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
        packed_lengths[doc_key] += piece.length
    assert all(
        length == len(token_ids[doc_id])
        for (doc_id, _), length in packed_lengths.items()
    )
    assert {doc_id for doc_id, _ in packed_lengths} == set(token_ids) and max(
        sequence_lengths.values()
    ) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_in_order(spark, odd_docs, name):
    packed_df = pack_documents(
        create_corpus_df(spark, odd_docs),
        tokenizer_path(name),
        PackingConfig(capacity=48),
        segment_bytes=30_000,
    )
    token_ids = encode_docs(odd_docs, name)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    lengths = assert_contiguous_packing(pieces, token_ids, 48)
    copy_counts = Counter(doc_id for doc_id, _ in odd_docs)
    expected_order = sorted(
        (copy, brute_force.place(doc_id), doc_id)
        for doc_id, n in copy_counts.items()
        for copy in range(n)
    )
    sequences = (
        assemble_sequences(packed_df, 48, pad_id=9).orderBy("sequence_id").collect()
    )
    assert [row.length for row in sequences] == lengths
    token_stream = b"".join(row.ids[: 4 * row.length] for row in sequences)
    assert token_stream == b"".join(
        token_ids[doc_id].tobytes() for _, _, doc_id in expected_order
    )
    assert all(
        np.frombuffer(row.ids, "<u4")[row.length :].tolist() == [9] * (48 - row.length)
        for row in sequences
    )


def test_sample_is_packed_with_low_padding(spark, sample_dir, sample_docs):
    token_ids = encode_docs(sample_docs)
    pieces = (
        queries.sequence_packing(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert np.mean(assert_contiguous_packing(pieces, token_ids, 2048)) > 0.98 * 2048
    assert all(
        p.ids_crc32
        == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length].tobytes())
        for p in pieces
    )


def test_cached_word_encoding_matches_tokenizer():
    rng = random.Random(11)
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    texts = [
        f"{prefix}{letter}{suffix}"
        for letter in letters
        for prefix in ("", "Ah")
        for suffix in ("", ".", ",")
    ]
    texts += [
        "".join(rng.choices("aAsSİıßŉǰΣé\u0301.,' 1茶", k=rng.randint(1, 8)))
        for _ in range(20_000)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))
    token_ids, end_offsets = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    for text, actual in zip(texts, np.split(token_ids, end_offsets[:-1]), strict=True):
        assert (
            actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), text


def test_cut_cost_matches_exhaustive_search():
    rng = random.Random(9)
    for _ in range(300):
        positions = np.cumsum(
            [0, *rng.choices(range(1, 9), k=rng.randint(1, 40))]
        ).tolist()
        penalties = {position: rng.choice([0, 3, 25]) for position in positions}
        min_cost = {0: 0}
        for end in positions[1:]:
            min_cost[end] = penalties[end] + min(
                cost + 20 - (end - start)
                for start, cost in min_cost.items()
                if end - start <= 20
            )
        windows = list(
            pairwise(find_optimal_cuts(positions, list(penalties.values()), 20))
        )
        assert (
            all(0 < end - start <= 20 for start, end in windows)
            and windows[-1][1] == positions[-1]
        )
        assert (
            sum(20 - (end - start) + penalties[end] for start, end in windows)
            == min_cost[positions[-1]]
        )


def test_query_cut_cost_matches_exhaustive_search(spark, tmp_path):
    rng, config = random.Random(12), PackingConfig()
    texts = [generate_text(rng, rng.choice([0, 30, 400, 1500])) for _ in range(20)]
    docs = list(enumerate([*texts, generate_text(rng, 2500).replace(".", ""), None]))
    period_id = Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER)).token_to_id(
        ".</w>"
    )
    penalties, position, last_boundary = {}, 0, 0
    for token_ids in encode_docs(docs).values():
        for i, token_id in enumerate(token_ids, start=1):
            position += 1
            if i == len(token_ids) or token_id == period_id:
                penalties[position], last_boundary = (
                    config.sentence_penalty * (i < len(token_ids)),
                    position,
                )
            elif (position - last_boundary) % packing.FORCED_CUT_EVERY == 0:
                penalties[position] = config.forced_penalty
    min_cost = {0: 0}
    for end in penalties:
        min_cost[end] = penalties[end] + min(
            cost + 2048 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 2048
        )
    lengths_df = (
        queries.sequence_packing(spark, write_corpus(tmp_path, docs))
        .groupBy("sequence_id")
        .sum("length")
    )
    lengths = [length for _, length in sorted(lengths_df.collect())]
    assert (
        sum(
            2048 - length + penalties[end]
            for length, end in zip(lengths, np.cumsum(lengths))
        )
        == min_cost[position]
    )
