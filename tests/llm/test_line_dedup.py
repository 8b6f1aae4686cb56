import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    VOCABULARY,
    assert_extra_columns_preserved,
    assert_same_rows,
    create_corpus_df,
    apply_random_edits,
)
from tests.support import settings
from tillwise.llm import line_dedup, line_sketches, queries, token_grid
from tillwise.llm.line_dedup import remove_similar_lines
from tillwise.llm.workspace import Workspace


def expected_rows(docs, threshold):
    cleaned = brute_force.without_similar_lines(docs, threshold)
    return [(doc_id, cleaned[doc_id, text]) for doc_id, text in docs]


@pytest.mark.parametrize("native", [True, False])
def test_matches_brute_force_on_edge_cases(spark, odd_docs, native):
    rows = remove_similar_lines(
        create_corpus_df(spark, odd_docs), native=native
    ).collect()
    assert_same_rows(
        ((row.doc_id, row.text) for row in rows), expected_rows(odd_docs, 0.8)
    )
    assert_extra_columns_preserved(rows)
    assert {(row.n_lines, row.n_removed_lines) for row in rows if row.text is None} == {
        (0, 0)
    }


@pytest.mark.parametrize("native", [True, False])
@pytest.mark.parametrize(("threshold", "passes"), [(0.5, 1), (0.8, 3), (1.0, 2)])
def test_lines_above_and_below_similarity_threshold(spark, threshold, passes, native):
    rng = random.Random(3)
    lines = [
        " ".join(rng.sample(VOCABULARY[: 2 * size + 4], size))
        for size in (*range(1, 14), 40, 63, 64, 70, 300)
    ]
    for _ in range(1200):
        line = rng.choice(lines)
        lines.append(apply_random_edits(rng, line, rng.randint(0, 2 + len(line) // 12)))
    rng.shuffle(lines)
    docs = [(doc_id, "\n".join(lines[doc_id::150])) for doc_id in range(150)]
    actual_df = remove_similar_lines(
        create_corpus_df(spark, docs), threshold, passes, native
    ).select("doc_id", "text")
    assert_same_rows(actual_df.collect(), expected_rows(docs, threshold))


@pytest.mark.parametrize("batch_rows", [2, 100, 8191, 8192, 10_000])
def test_sketch_is_independent_of_batch_size(batch_rows):
    levels = np.random.default_rng(5).integers(
        2**line_sketches.LEVEL_BITS, size=2**line_sketches.CELL_BITS
    )
    line = " ".join(VOCABULARY[: line_sketches.WIDE_BITMAP_MIN_WORDS])

    def compute_sketch(n_rows):
        return line_sketches._sketch_batch(
            pa.array(["x"] * (n_rows - 1) + [line]), levels, Fraction(4, 5)
        )[-1].as_py()

    assert compute_sketch(batch_rows) == compute_sketch(1)


@pytest.mark.parametrize("copies", [2, 100], ids=["pairs", "crowds"])
def test_near_duplicates_match_across_batches_of_different_sizes(spark, copies):
    # 600 synthetic lines, in groups that differ by one word. A single task processes them in batches of 400 and 200.
    rng = random.Random(5)
    originals = [
        rng.sample(VOCABULARY, (20, 40, 90)[i % 3]) for i in range(600 // copies)
    ]
    docs = [
        (doc_id, " ".join([*original, f"own{doc_id}"]))
        for doc_id, original in enumerate(originals * copies)
    ]
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "400",
        },
    ):
        actual = (
            remove_similar_lines(create_corpus_df(spark, docs), native=False)
            .select("doc_id", "text")
            .collect()
        )
    assert_same_rows(actual, expected_rows(docs, 0.8))


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_docs):
    rows = queries.line_dedup(spark, sample_dir).collect()
    assert_same_rows(
        ((row.doc_id, row.text) for row in rows), expected_rows(sample_docs, 0.8)
    )
    assert all(
        row.n_lines - row.n_removed_lines == len(row.text.split("\n"))
        for row in rows
        if row.text
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []

    def spy_verify(pairs_df, *args, verify=line_dedup._later_of_matches):
        pair_counts.append(pairs_df.count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_later_of_matches", spy_verify)
    docs = [(i // 2, " ".join([*VOCABULARY[:40], f"own{i}"])) for i in range(2000)]
    assert [
        row.doc_id
        for row in remove_similar_lines(create_corpus_df(spark, docs))
        .filter("text != ''")
        .collect()
    ] == [0]
    assert sum(pair_counts) < 2 * len(docs)


@pytest.mark.parametrize("n_lines", [600, 2400])
def test_templated_lines_do_not_skew_join_keys(spark, monkeypatch, n_lines):
    pairs_per_key = []

    def spy_prefix_pairs(
        probes_df, index_df, threshold, prefix_pairs=line_dedup._prefix_pairs
    ):
        pairs_per_key.extend(
            count
            for _, count in probes_df.join(index_df, "token")
            .groupBy("token")
            .count()
            .collect()
        )
        return prefix_pairs(probes_df, index_df, threshold)

    monkeypatch.setattr(line_dedup, "_prefix_pairs", spy_prefix_pairs)
    monkeypatch.setattr(token_grid, "LINES_PER_BAND", 50)
    # Synthetic log lines: six fixed words, and six fields with six possible values each.
    rng = random.Random(8)
    fields = (
        " ".join(f"f{field}={rng.randrange(6)}" for field in range(6))
        for _ in range(n_lines)
    )
    docs = [
        (doc_id, f"a request was served with status {values}")
        for doc_id, values in enumerate(fields)
    ]
    actual = (
        remove_similar_lines(create_corpus_df(spark, docs), passes=1)
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(actual, expected_rows(docs, 0.8))
    assert max(pairs_per_key) < 2 * 50**2 < (n_lines / 6) ** 2 < sum(pairs_per_key)


@pytest.fixture(scope="module")
def working_tables(spark):
    """The columns and query plans of each bucketed table written during one deduplication run."""
    tables = []

    def spy_store_bucketed(
        workspace, df, *keys, store_bucketed=Workspace.store_bucketed
    ):
        tables.append((df.columns, df._jdf.queryExecution().toString()))
        return store_bucketed(workspace, df, *keys)

    docs = [(1, "a b c d e\nf"), (2, "g\na b c d e f")]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Workspace, "store_bucketed", spy_store_bucketed)
        actual = (
            remove_similar_lines(create_corpus_df(spark, docs))
            .select("doc_id", "text")
            .collect()
        )
    assert_same_rows(actual, [(1, "a b c d e\nf"), (2, "g")])
    return tables


def test_word_level_lookup_table_is_not_inlined_in_query_plans(working_tables):
    assert max(len(plans) for _, plans in working_tables) < 2**line_sketches.CELL_BITS


def test_line_text_is_materialized_once(working_tables):
    assert sum("line" in columns for columns, _ in working_tables) == 1


def test_lines_of_very_different_lengths_do_not_share_join_keys(spark, monkeypatch):
    size_pairs = set()

    def spy_prefix_pairs(
        probes_df, index_df, threshold, prefix_pairs=line_dedup._prefix_pairs
    ):
        size_pairs.update(
            probes_df.alias("a")
            .join(index_df.alias("b"), "token")
            .select("a.size", "b.size")
            .collect()
        )
        return prefix_pairs(probes_df, index_df, threshold)

    monkeypatch.setattr(line_dedup, "_prefix_pairs", spy_prefix_pairs)
    # Each word of the long line is also a single-word line, so all of its prefix tokens also occur in short lines.
    docs = list(enumerate([" ".join(VOCABULARY[:30]), *VOCABULARY[:30]]))
    assert_same_rows(
        remove_similar_lines(create_corpus_df(spark, docs), passes=1)
        .select("doc_id", "text")
        .collect(),
        docs,
    )
    assert size_pairs == {(1, 1), (30, 30)}


def test_lines_exactly_at_threshold_match_across_length_buckets(spark):
    lines = [
        " ".join(f"{size}/{step}/{i}" for i in range(length))
        for size in range(5, 260, 5)
        for step in (1, -1)
        for length in (size, size * 4 // 5)[::step]
    ]
    actual = (
        remove_similar_lines(create_corpus_df(spark, list(enumerate(lines))), passes=1)
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        actual,
        [(doc_id, "" if doc_id % 2 else line) for doc_id, line in enumerate(lines)],
    )


def test_prefix_join_reuses_one_exchange_for_both_sides(spark, monkeypatch):
    plans = []

    def spy_prefix_pairs(
        probes_df, index_df, threshold, prefix_pairs=line_dedup._prefix_pairs
    ):
        pairs_df = prefix_pairs(probes_df, index_df, threshold)
        pairs_df.collect()
        plans.append(pairs_df._jdf.queryExecution().executedPlan().toString())
        return pairs_df

    monkeypatch.setattr(line_dedup, "_prefix_pairs", spy_prefix_pairs)
    docs = [(1, "a b c d e\nf"), (2, "g\na b c d e f")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = (
            remove_similar_lines(create_corpus_df(spark, docs), passes=1)
            .select("doc_id", "text")
            .collect()
        )
    assert_same_rows(actual, [(1, "a b c d e\nf"), (2, "g")])
    assert any(
        "ReusedExchange" in plan_node and "token" in plan_node
        for plan_node in plans[0].splitlines()
    )


def test_lines_sharing_one_word_are_not_clustered(spark, monkeypatch):
    cluster_keys = []

    def spy_cluster_pairs(lines_df, *args, cluster_pairs=line_dedup._pairs_in_crowds):
        cluster_keys.extend(row.crowd for row in lines_df.select("crowd").collect())
        return cluster_pairs(lines_df, *args)

    monkeypatch.setattr(line_dedup, "_pairs_in_crowds", spy_cluster_pairs)
    docs = list(
        enumerate(
            f"row{row} column{column}" for row in range(40) for column in range(40)
        )
    )
    assert_same_rows(
        remove_similar_lines(create_corpus_df(spark, docs), passes=1)
        .select("doc_id", "text")
        .collect(),
        docs,
    )
    assert len(set(cluster_keys)) == len(docs)


def test_line_is_fetched_once_per_candidate_batch_and_can_match_in_any_batch(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "WORDS_PER_TRIAL", 16)
    # Lines 7 to 13 are lines 0 to 6 with one extra word. Each line is paired with every line in the other half.
    lines = [[f"{key % 7}/{word}" for word in range(5 + key // 7)] for key in range(14)]
    rows = [(key, 0, key, " ".join(line)) for key, line in enumerate(lines)]
    texts_df = spark.createDataFrame(rows, ["key", "tag", "place", "line"])
    line_refs = [(key, 0, len(line)) for key, line in enumerate(lines)]
    pair_rows = [
        left + right for left in line_refs for right in line_refs if left[2] != right[2]
    ]
    pairs_df = spark.createDataFrame(
        pair_rows, line_dedup.END + line_dedup.OTHER_END_COLUMNS
    )
    assert line_dedup._build_verification_batches(pairs_df).count() == len(
        pair_rows
    ) + 3 * len(lines)
    duplicates = line_dedup._later_of_matches(
        pairs_df, texts_df, Fraction(4, 5)
    ).collect()
    assert sorted(row.key for row in duplicates) == list(range(7, 14))


def test_sketch_is_independent_of_chunk_boundaries(spark):
    rows = [
        (size, 0, " ".join(f"word{i}" for i in range(size))) for size in range(1, 100)
    ]
    hashed_df = line_sketches.hash_line_words(
        spark.createDataFrame(rows, ["key", "tag", "line"])
    )
    conf_before = spark.conf.getAll
    sketches = (
        line_sketches.sketch_with_spark(hashed_df, Fraction(1, 100))
        .join(hashed_df, ["key", "tag"])
        .collect()
    )
    assert spark.conf.getAll == conf_before and len(sketches) == len(rows)
    hash_mask = 2**line_sketches.HASH_BITS - 1
    for row in sketches:
        hashes = np.array(row.hashes)
        bit_masks = 1 << (hashes & 63)
        upper_bits = (
            np.bitwise_xor.reduce(bit_masks[hashes < 0])
            if row.key >= line_sketches.WIDE_BITMAP_MIN_WORDS
            else None
        )
        assert (row.size, row.bits, row.upper_bits) == (
            row.key,
            np.bitwise_xor.reduce(bit_masks),
            upper_bits,
        )
        assert sorted(token & hash_mask for token in row.prefix) == sorted(
            hashes & hash_mask
        )
