import hashlib
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import assert_same_rows, create_corpus_df, write_corpus
from tests.support import settings
from tillwise.functions.text import WHITE_SPACE
from tillwise.llm import queries, token_spans
from tillwise.llm.token_alignment import (
    BYTE_LEVEL_TOKENIZER,
    PIECE_MODEL,
    CorpusLinks,
    align_documents,
)

PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 32
]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


@cache
def files():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return (tokenizer_dir / BYTE_LEVEL_TOKENIZER).read_text("utf-8"), (
        tokenizer_dir / PIECE_MODEL
    ).read_bytes()


@cache
def tokenizers():
    byte_tokenizer = Tokenizer.from_str(files()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_proto=files()[1])


def piece_to_bytes(piece):
    return (
        bytes([int(piece[1:5], 16)])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )


def reference_alignment_groups(text):
    """Compute alignment groups from the full text's token bytes, without spans, word splitting or caching."""
    if not text:
        return []
    byte_tokenizer, sp_tokenizer = tokenizers()
    a_ids = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = sp_tokenizer.encode(text)
    a_bytes = [
        bytes(map(CHAR_TO_BYTE.get, byte_tokenizer.id_to_token(token_id)))
        for token_id in a_ids
    ]
    b_bytes = [piece_to_bytes(sp_tokenizer.id_to_piece(token_id)) for token_id in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    offsets = (accumulate(map(len, side), initial=0) for side in (a_bytes, b_bytes))
    a_index, b_index = (
        {offset: i for i, offset in enumerate(side)} for side in offsets
    )
    boundaries = sorted(a_index.keys() & b_index.keys())
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in pairwise(boundaries)
    ]


def reference_alignment_stats(docs):
    """Return the expected per-document statistics and token pair table."""
    doc_groups = [reference_alignment_groups(text) for _, text in docs]
    doc_links = [
        Counter(link for group in groups for link in product(*group))
        for groups in doc_groups
    ]
    pair_counts = Counter(pair for links in doc_links for pair in links)
    max_counts = Counter()
    for (a, _), count in pair_counts.items():
        max_counts[a] = max(max_counts[a], count)
    rows = []
    for (doc_id, _), groups, links in zip(docs, doc_groups, doc_links):
        sizes = (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
        )
        n_best = sum(
            n for pair, n in links.items() if pair_counts[pair] == max_counts[pair[0]]
        )
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        fingerprint = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        rows.append(
            (
                doc_id,
                *sizes,
                n_best,
                sum(n * pair_counts[pair] for pair, n in links.items()),
                fingerprint,
            )
        )
    return rows, [
        (a, b, count, count == max_counts[a]) for (a, b), count in pair_counts.items()
    ]


def generate_edge_case_texts(count):
    """Generate random texts from characters and tokens that could break splitting at word boundaries."""
    rng = random.Random(count)
    fragments = [
        *WHITE_SPACE,
        *" " * 25,
        *"aaé.'1茶🌸𝔘£あ\0\x1c\u0901\u180e\u200b\ufeff\ufffd",
    ]
    fragments += [
        "'s",
        " the",
        "ing",
        "\r\n",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(count)
    ]
    return [f"{text}▁{text}" if i % 40 == 0 else text for i, text in enumerate(texts)]


def test_per_word_alignment_matches_full_text_alignment(monkeypatch):
    monkeypatch.setattr(token_spans, "MOST_REMEMBERED_BYTES", 100_000)
    aligner = token_spans.Aligner(*files())
    texts = generate_edge_case_texts(6000)
    for start in range(0, len(texts), 2000):
        batch = texts[start : start + 2000]
        for text, groups in zip(
            batch,
            aligner.groups(
                pa.array([f" {text}".encode() for text in batch])
            ).to_pylist(),
        ):
            assert [
                (group["a"], group["b"]) for group in groups
            ] == reference_alignment_groups(text), repr(text)


def test_sample_matches_reference(spark, sample_dir, sample_docs):
    assert_same_rows(
        queries.tokenizer_alignment(spark, sample_dir).collect(),
        reference_alignment_stats(sample_docs)[0],
    )


def test_edge_case_documents_when_pairs_exceed_broadcast_limit(spark, odd_docs):
    docs = [*odd_docs, (1, "er" * 300), *enumerate(generate_edge_case_texts(200))]
    expected_stats, expected_pairs = reference_alignment_stats(docs)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        links = CorpusLinks(align_documents(create_corpus_df(spark, docs, 2)))
        actual = links.documents(most_broadcast_pairs=100).collect()
    assert_same_rows(
        [(*row[:4], *row[5:], row.fingerprint) for row in actual], expected_stats
    )
    assert_same_rows(links.pairs().collect(), expected_pairs)


def test_counts_links_in_large_group_without_materializing_them(spark):
    ((a_ids, b_ids),) = (
        group
        for group in reference_alignment_groups("er" * 100_000)
        if len(group[0]) > 1000
    )
    (row,) = (
        CorpusLinks(align_documents(create_corpus_df(spark, [(1, "er" * 100_000)], 1)))
        .documents()
        .collect()
    )
    assert row.count_sum == row.n_links >= len(a_ids) * len(b_ids) > 10**9


def test_handles_unalignable_texts_and_empty_input(spark, tmp_path):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert align_documents(invalid_utf8_df).first().groups == []
    result_df = queries.tokenizer_alignment(
        spark, write_corpus(tmp_path, [(1, None), (2, ""), (3, "a▁b")])
    )
    assert_same_rows(
        result_df.collect(), [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)]
    )
    assert queries.tokenizer_alignment(spark, write_corpus(tmp_path, [])).isEmpty()
