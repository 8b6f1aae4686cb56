import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import apply_random_edits, generate_text


@pytest.fixture(scope="session")
def odd_docs() -> list[tuple]:
    """Synthetic (doc_id, text) rows covering edge cases.

    Includes exact and near-duplicate texts, shared passages, nulls, duplicate rows and unusual whitespace.
    """
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randint(1, 260)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.choice([0, 1, 2, 4, 9]))
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(rng, 9)} {' '.join(rng.choice(texts).split()[3:n])}"
        for n in range(48, 66)
    ]
    long_text = generate_text(rng, 30_000, line_words=4000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 20),
        None,
        None,
        "",
        " \t\n\r\x0b\x0c",
        "x",
        "x\n\nx",
        "echo " * 200,
    ]
    texts += [
        "茶 🌸\xa0é a\tb\r\nc\x0bd\x0ce\x1ff\x85g",
        "<|endoftext|> ΟΔΟΣ é ́ 12,5\x00",
        "z" * 9000,
    ]
    ids = rng.sample(range(-50, 5000), len(texts))
    docs = list(zip(ids, texts))
    null_id_doc = None, f"{texts[5]}\n{generate_text(rng, 70)}"
    return [
        *docs,
        docs[3],
        docs[3],
        null_id_doc,
        (2**62, texts[6]),
        (-(2**63), texts[7]),
    ]


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
