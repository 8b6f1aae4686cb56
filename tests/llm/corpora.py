"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

VOCABULARY = [
    "the",
    "of",
    "and",
    *("".join(parts) for parts in product("bdklmnrst", "aeioué", "lmnrs", "aeiou")),
]
WORD_WEIGHTS = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "order",
    "variant",
    "digest",
    "size",
    "count",
    "copy",
    "lines",
    "kept",
    "document",
    "key",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int, line_words: int = 25) -> str:
    separators = rng.choices(
        [" ", ". ", ".\n"], [line_words, line_words / 10, 1], k=n_words
    )
    return "".join(
        word + sep
        for word, sep in zip(
            rng.choices(VOCABULARY, WORD_WEIGHTS, k=n_words), separators
        )
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(0, 1)
        )
    return " ".join(words)


def to_arrow_table(docs: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) rows, adding the `CONFLICTING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([doc[0] for doc in docs], pa.int64()),
        "text": pa.array([doc[1] for doc in docs], pa.string()),
        "source": pa.array(
            [doc[2] if len(doc) > 2 else None for doc in docs], pa.string()
        ),
        "n_chars": pa.array([None] * len(docs), pa.int64()),
    }
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(docs), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def create_corpus_df(spark, docs: list[tuple], n_partitions: int = 3):
    return spark.createDataFrame(to_arrow_table(docs)).repartition(n_partitions)


def write_corpus(output_dir, docs: list[tuple]) -> str:
    pq.write_table(to_arrow_table(docs), f"{output_dir}/documents.parquet")
    return str(output_dir)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain exactly the same rows, ignoring order."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert not actual - expected and not expected - actual, str(
        (actual - expected, expected - actual)
    )[:600]


def assert_extra_columns_preserved(rows) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
