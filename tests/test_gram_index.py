"""Tests that name matching shuffles only the reachable part of its n-gram index without missing any match."""

import pytest

from tests.support import assert_rows_equal, settings
from tests.test_plans import count_shuffled_rows
from tests.test_shop_names import NAMES_SCHEMA, find_best_match
from tillwise.operators.resolution import (
    match_outlets,
    distinct_outlet_names,
    distinct_shop_names,
)
from tillwise.operators.similarity import NGRAM_SIZES, find_best_matches
from tillwise.session import stage

# A synthetic chain with enough branches that the index entries for its n-grams exceed one block.
BRANCH_NAMES = [f"the corner coffee house {number}" for number in range(600)]
OUTLETS = ["the corner cofee house 17", "corner coffee house", "zzz"]


def test_exhaustive_search_does_not_shuffle_frequent_ngram_entries(spark):
    rows = [("p", name, True, None) for name in BRANCH_NAMES] + [
        ("p", name, False, 0.6) for name in OUTLETS
    ]
    names_df = stage(spark.createDataFrame(rows, NAMES_SCHEMA))
    # The full n-gram table exceeds this broadcast threshold, but the frequent n-gram table fits.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert (
            count_shuffled_rows(find_best_matches(names_df))
            < len(NGRAM_SIZES) * sum(map(len, BRANCH_NAMES)) / 2
        )


@pytest.mark.parametrize("shops", [BRANCH_NAMES, []], ids=["chain", "no shops"])
def test_matches_brute_force_with_null_blank_and_duplicate_names(spark, shops):
    def create_dirty_dfs(column, names):
        return [
            spark.createDataFrame(
                [(name,) for name in [*names, *names, None, "", " "]],
                f"{column} string",
            )
        ]

    matches_df = match_outlets(
        distinct_outlet_names(create_dirty_dfs("outlet_name", OUTLETS)),
        distinct_shop_names(create_dirty_dfs("shop_name", shops)),
    )
    assert_rows_equal(
        matches_df.drop("method"),
        [(name, *find_best_match(name, shops, 0.6)) for name in OUTLETS],
        0,
    )
