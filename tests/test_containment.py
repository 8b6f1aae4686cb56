"""Check the substring containment join against a brute-force comparison of all pairs."""

import random
import re

from tests.support import assert_rows_equal, settings
from tests.test_plans import get_final_plan
from tillwise.operators.campaign_model import CampaignModel
from tillwise.operators.campaigns import build_revenue_summary
from tillwise.operators.containment import containment_join
from tillwise.queries import facts_in


def either_contains_other(left: str, right: str) -> bool:
    return left.lower() in right.lower() or right.lower() in left.lower()


def test_join_matches_brute_force_without_nested_loop_in_plan(spark):
    rng = random.Random(9)
    left, right = (
        ["".join(rng.choices("aAb%_.\\É🌸", k=rng.randint(0, 7))) for _ in range(150)]
        for _ in "lr"
    )
    input_dfs = [
        spark.createDataFrame(zip([*values, None]), [name])
        for name, values in (("l", left), ("r", right))
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = containment_join(*input_dfs)
        assert not re.search("Cartesian|NestedLoop", get_final_plan(joined_df))
    assert_rows_equal(
        joined_df, {(a, b) for a in left for b in right if either_contains_other(a, b)}
    )
    assert containment_join(input_dfs[0], input_dfs[1].limit(0)).isEmpty()


def test_revenue_summary_flags_significance_by_substring_match(spark):
    codes_df = spark.sql(
        "SELECT explode(array(' a10', 'A', 'A1', 'A2', 'constant', 'mother')) AS voucher_code"
    )
    facts_df = codes_df.selectExpr(
        "*", "'mall' AS campaign_source", "1d AS amount", "'1' AS receipt_no"
    )
    terms_df = spark.sql(
        "VALUES ('const', true), ('camp_A1', true), ('camp_A2', false), ('camp_other', true)"
    )
    summary_df = build_revenue_summary(
        facts_df, terms_df.toDF("feature", "significant"), match="substring"
    )
    assert_rows_equal(
        summary_df.filter("significant").select("voucher_code"),
        zip(["a10", "A", "A1", "mother"]),
    )
