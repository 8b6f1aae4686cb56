"""Tests that the name tree search is exact and scales much better than an all-pairs comparison."""

import random
from pathlib import Path

from tests.support import assert_rows_equal, settings
from tests.test_shop_names import NAMES_SCHEMA, count_joined_rows, find_best_match
from tillwise.operators import name_tree
from tillwise.operators.similarity import find_best_matches
from tillwise.queries.shop_names import match_outlet_names
from tillwise.session import stage

BUSINESS_TYPES = "atelier bakery books cycles deli florist grill jewels mobile optics outdoor paper salon spa toys".split()


def random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvxz") + rng.choice("aeiou")
        for _ in range(rng.randint(4, 5))
    )


def test_joined_row_count_grows_subquadratically(spark, sample_dir, monkeypatch):
    small_count = count_joined_rows(
        monkeypatch, lambda: match_outlet_names(spark, sample_dir)
    )
    large_count = count_joined_rows(
        monkeypatch,
        lambda: match_outlet_names(spark, str(Path(sample_dir).with_name("sf0.1"))),
    )
    # With 10x the shops and outlets, an all-pairs comparison would join 100x the rows.
    assert large_count < 10**1.5 * small_count


def test_prunes_candidates_when_outlets_and_shops_share_syllables(spark, monkeypatch):
    """Cover the hard case for pruning: a name nearly matches every shop group until most characters are fixed."""
    rng = random.Random(1)
    shops = {f"{random_word(rng)} {rng.choice(BUSINESS_TYPES)}" for _ in range(2000)}
    outlets = {random_word(rng)[::-1] for _ in range(20)}
    rows = [
        ("p", name, name in shops, None if name in shops else 0.6)
        for name in shops | outlets
    ]
    names_df = stage(spark.createDataFrame(rows, NAMES_SCHEMA))
    matches = []
    assert (
        count_joined_rows(
            monkeypatch, lambda: matches.extend(find_best_matches(names_df).collect())
        )
        < len(shops) * len(outlets) / 4
    )
    assert_rows_equal(
        matches,
        [("p", name, *find_best_match(name, shops, 0.6)) for name in outlets],
        0,
    )


def test_deep_tree_without_broadcast_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(name_tree, "TOP_GROUPS", 2)
    monkeypatch.setattr(name_tree, "MAX_BROADCAST_GROUPS", 0)
    monkeypatch.setattr("tillwise.operators.similarity.TREE_COST", -1)
    rng = random.Random(5)

    def random_names(count: int) -> set[str]:
        return {
            "".join(rng.choices("abcde 1é茶", k=rng.choice([1, 7, 8, 62, 63, 70])))
            for _ in range(count)
        }

    shops = random_names(180)
    cutoffs = {
        name: rng.choice([0.3, 0.45, 0.6]) for name in sorted(random_names(60) - shops)
    }
    names_df = spark.createDataFrame(
        [("p", name, name in shops, cutoffs.get(name)) for name in {*shops, *cutoffs}],
        NAMES_SCHEMA,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches = find_best_matches(stage(names_df)).collect()
    assert_rows_equal(
        matches,
        [
            ("p", name, *find_best_match(name, shops, cutoff))
            for name, cutoff in cutoffs.items()
        ],
        0,
    )


def test_group_aggregation_is_distributed_across_partitions(spark, monkeypatch):
    partition_counts = []

    def with_masks_spy(names_df, original_with_masks=name_tree.with_masks):
        partition_counts.extend(
            names_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        return original_with_masks(names_df)

    monkeypatch.setattr(name_tree, "with_masks", with_masks_spy)
    tree = name_tree.NameTree(
        stage(spark.range(4000).selectExpr("'p' AS pool", "'shop ' || id AS name"))
    )
    assert sum(count for _, count in partition_counts) == tree.size == 4000
    assert max(count for _, count in partition_counts) < tree.size / 3
