import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_same_rows,
    create_corpus_df,
    write_corpus,
)
from tillwise.llm import mixing, queries
from tillwise.llm.cube import COUNT_ERROR_COST, run_flight_phase, run_landing_phase


def allocate_capped_budget(sizes, weights, budget, limit):
    """Allocate the budget by weight, capping each source and redistributing the excess until all are within the cap."""
    targets, total = {}, budget * sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: limit * sizes[source]
            for source in remaining
            if scale * weights[source] > limit * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


@pytest.fixture(scope="module")
def docs():
    """Return a corpus with a skewed source, a null source, a zero-word source, null IDs and a heavily duplicated row."""
    rng = random.Random(8)
    sources = ["hot"] * 4 + ["Z", "a", "é", "🌸", "￮", "null", None]
    docs = [
        (doc_id, "w " * int(rng.expovariate(1 / 60)), rng.choice(sources))
        for doc_id in range(1500)
    ]
    return [
        *docs,
        (1500, None, "void"),
        (None, "a b", "a"),
        (None, "c", "a"),
        *[(1501, "same old row", "hot")] * 500,
    ]


def test_each_source_reaches_target_size(spark, docs, tmp_path):
    rows = queries.source_mix(spark, write_corpus(tmp_path, docs)).collect()
    expected_rows = [
        (doc_id, len(brute_force.words(text)), source) for doc_id, text, source in docs
    ]
    assert_same_rows(
        ((row.doc_id, row.size, row.source) for row in rows), expected_rows
    )
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_capped_budget(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], rel=0.01
        )
        expected_count = len(source_rows) * targets[source] / max(sizes[source], 1)
        assert sum(row.copies for row in source_rows) == pytest.approx(
            expected_count, abs=6
        )
        assert all(
            row.taken == row.copies * row.size and row.copies in (0, 1, 2)
            for row in source_rows
        )


def test_small_chunks_stay_balanced_and_mix_matches_plan(spark, docs):
    weights_df = spark.createDataFrame(
        [("hot", 0.7), (None, 0.3), ("absent", 5.0)], "source string, weight double"
    )
    plan_df, reordered_plan_df = (
        mixing.plan_mix(
            create_corpus_df(spark, rows, partitions),
            weights_df,
            budget=0.3,
            units_per_chunk=60,
        )
        for rows, partitions in ((docs, 2), (docs[::-1], 5))
    )
    plan_rows = plan_df.collect()
    assert_same_rows(
        (row[1:] for row in reordered_plan_df.collect()), (row[1:] for row in plan_rows)
    )
    mixed_rows = mixing.apply_mix(create_corpus_df(spark, docs), plan_df).collect()
    assert_extra_columns_preserved(mixed_rows)
    assert_same_rows(
        ((row.doc_id,) for row in mixed_rows),
        ((row.doc_id,) for row in plan_rows for _ in range(row.copies)),
    )
    sampled_words = Counter()
    total_words = sum(len(brute_force.words(text)) for _, text, _ in docs)
    for row in mixed_rows:
        sampled_words[row.source] += len(brute_force.words(row.text))
    assert dict(sampled_words) == pytest.approx(
        {"hot": 0.21 * total_words, None: 0.09 * total_words}, rel=0.01
    )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = [900, 40, 40, 40, 7, 0, 300, 55]
    initial = [0.1, 0.9, 0.5, 0.3, 0.25, 0.6, 0.8, 0.45]
    outcomes = []
    for seed in range(4000):
        probabilities = list(initial)
        assert (
            len(
                run_flight_phase(
                    list(range(8)), sizes, probabilities, random.Random(seed)
                )
            )
            <= 2
        )
        outcomes.append(probabilities)
    assert np.allclose(np.dot(outcomes, sizes), np.dot(initial, sizes)) and np.allclose(
        np.sum(outcomes, 1), sum(initial)
    )
    assert np.allclose(np.mean(outcomes, axis=0), initial, atol=0.03)


def landing_cost(selection, sizes, probabilities):
    errors = [
        selected - probability
        for selected, probability in zip(selection, probabilities)
    ]
    size_error = abs(sum(error * size for error, size in zip(errors, sizes)))
    return size_error + COUNT_ERROR_COST * max(sum(sizes) / len(sizes), 1) * abs(
        sum(errors)
    )


def test_landing_phase_minimizes_cost():
    rng = random.Random(4)
    for n_units in [*range(1, 9)] * 10:
        sizes = rng.choices([0, 1, 7, 7, 90, 4000], k=n_units)
        probabilities = [rng.random() for _ in sizes]
        rounded = list(probabilities)
        run_landing_phase(list(range(n_units)), sizes, rounded)
        min_cost = min(
            landing_cost(selection, sizes, probabilities)
            for selection in product((0, 1), repeat=n_units)
        )
        assert set(rounded) <= {0, 1} and landing_cost(
            rounded, sizes, probabilities
        ) == pytest.approx(min_cost)
