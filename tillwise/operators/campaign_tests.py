"""Per-campaign t-tests against the overall mean spend, with checks of the normality assumption."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillwise.functions.distributions import SIGNIFICANCE_LEVEL, t_two_sided
from tillwise.functions.numbers import round_for_display, round_columns
from tillwise.operators.campaigns import BY_CODE, OVERALL, build_spend_profile
from tillwise.operators.ordering import with_position
from tillwise.operators.shapiro import shapiro_wilk, shapiro_wilk_by_ranks
from tillwise.operators.skew import find_hot_keys, skew_join
from tillwise.session import stage

# Above this sample size, the sample mean is assumed to be normally distributed and the test is skipped.
MAX_NORMALITY_TEST_SIZE = 30
# Samples up to this size are collected into one row for testing. Larger ones use distributed ranking.
MAX_COLLECTED_SAMPLE_SIZE = 30

VERDICT_CONDITIONS = {
    "significant_above": "significant AND direction = 'above'",
    "significant_below": "significant AND direction = 'below'",
    "normal": "normal",
    "not_normal": "normal IS NOT TRUE",
    "reliable_above": "significant AND normal AND direction = 'above'",
    "reliable_below": "significant AND normal AND direction = 'below'",
}


def compute_campaign_moments(facts: DataFrame) -> DataFrame:
    """Compute the count, mean and variance of spend per voucher code, along with the overall mean.

    Groups with a constant amount get an exact mean and zero variance.
    """
    return extract_campaign_moments(stage(build_spend_profile(facts, BY_CODE, OVERALL)))


def extract_campaign_moments(profile: DataFrame) -> DataFrame:
    """Extract the `compute_campaign_moments` result from a materialised spend profile."""
    overall_rows = (
        profile.filter(f"grain = {len(OVERALL)}")
        .select(round_for_display("mean"))
        .collect()
    )
    by_code = profile.filter(
        f"grain = {len(BY_CODE)} AND voucher_code IS NOT NULL AND n_amounts > 0"
    )
    source_sql = "if(mall, 'mall', 'brand') AS campaign_source"
    moments = by_code.selectExpr(
        "voucher_code", source_sql, "n_amounts AS n", "mean", "variance"
    )
    return moments.withColumn(
        "overall_mean", lit(overall_rows[0][0] if overall_rows else None).cast("double")
    )


def t_tests(moments: DataFrame) -> DataFrame:
    """Run a two-sided one-sample t-test of each campaign against the overall mean.

    Campaigns with a single observation get null test results.
    """
    differences = moments.selectExpr(
        "*", "if(n > 1, mean - overall_mean, NULL) AS diff_from_mean"
    )
    statistics = differences.selectExpr(
        "*",
        "if(variance > 0, diff_from_mean / sqrt(variance / (n - 1)), NULL) AS t_stat",
    )
    is_t_infinite = expr("variance = 0 AND diff_from_mean != 0")
    results = statistics.withColumn(
        "p_value", when(is_t_infinite, 0.0).otherwise(t_two_sided("t_stat", "n - 1"))
    )
    return results.selectExpr(
        "voucher_code",
        "campaign_source",
        "n",
        "mean AS campaign_mean",
        "overall_mean",
        "diff_from_mean",
        "t_stat",
        "p_value",
        f"if(n > 1, coalesce(p_value < {SIGNIFICANCE_LEVEL}d, false), NULL) AS significant",
        "CASE WHEN diff_from_mean > 0 THEN 'above' WHEN diff_from_mean <= 0 THEN 'below' END AS direction",
    ).withColumns(round_columns("t_stat", "p_value"))


def run_normality_tests(
    moments: DataFrame,
    facts: DataFrame,
    largest_tested: int | None = MAX_NORMALITY_TEST_SIZE,
) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each campaign's spend.

    Campaigns with more than `largest_tested` observations are marked normal without testing. Pass None to remove
    the limit. Only small samples are collected into arrays.
    """
    if largest_tested is not None and largest_tested < 3:
        raise ValueError(
            f"a test needs three facts, so largest_tested cannot be {largest_tested}"
        )
    is_tested = f"n <= {largest_tested}" if largest_tested else "true"
    collect_limit = min(
        largest_tested or MAX_COLLECTED_SAMPLE_SIZE, MAX_COLLECTED_SAMPLE_SIZE
    )
    small_campaigns = moments.filter(f"n BETWEEN 3 AND {collect_limit}").select(
        "voucher_code"
    )
    non_hot_facts = facts.filter(
        ~col("voucher_code").isin(list(find_hot_keys(moments, "voucher_code", "n")))
    )
    samples = non_hot_facts.join(small_campaigns, "voucher_code", "left_semi").groupBy(
        "voucher_code"
    )
    results = shapiro_wilk(
        samples.agg(expr("sort_array(collect_list(amount)) AS sample")), collect_limit
    )
    if collect_limit != largest_tested:
        large_campaigns = moments.filter(f"n > {collect_limit} AND {is_tested}").select(
            "voucher_code"
        )
        results = results.union(
            shapiro_wilk_by_ranks(
                skew_join(facts, large_campaigns, "voucher_code"),
                "voucher_code",
                "amount",
            )
        )
    return (
        moments.join(results, "voucher_code", "left")
        .selectExpr(
            "voucher_code",
            "campaign_source",
            "n",
            "mean AS mean_amount",
            "if(n >= 3, sqrt(variance), NULL) AS std_amount",
            "shapiro_stat",
            "shapiro_p",
            f"NOT ({is_tested}) OR shapiro_p >= {SIGNIFICANCE_LEVEL}d AS normal",
        )
        .withColumns(round_columns("std_amount", "shapiro_stat", "shapiro_p"))
    )


def with_normality(t_tests: DataFrame, normality: DataFrame) -> DataFrame:
    return t_tests.join(
        normality.select("voucher_code", "shapiro_p", "normal"), "voucher_code"
    )


def build_ranked_report(
    t_tests: DataFrame, normality: DataFrame, roi: DataFrame
) -> DataFrame:
    """Join t-test, normality and ROI results, ranking significant campaigns first, then by descending difference."""
    report = (
        with_normality(t_tests, normality)
        .drop("shapiro_p")
        .join(roi.select("voucher_code", "roi"), "voucher_code")
    )
    difference = coalesce(round_for_display("diff_from_mean"), lit(0.0))
    return with_position(
        report, expr("significant IS NOT TRUE"), difference.desc(), "voucher_code"
    )


def filter_reliable_campaigns(t_tests: DataFrame, normality: DataFrame) -> DataFrame:
    """Return the campaigns that have a significant t-test and pass the normality check."""
    return (
        with_normality(t_tests, normality)
        .filter("significant AND normal")
        .selectExpr(
            "voucher_code",
            "campaign_source",
            "n",
            "campaign_mean",
            "overall_mean",
            "diff_from_mean",
            "direction",
            "p_value AS p_ttest",
            "shapiro_p AS p_shapiro",
        )
    )


def count_verdicts(
    t_tests: DataFrame, normality: DataFrame, name_reliable: bool = True
) -> DataFrame:
    """Count the campaigns with each verdict.

    With `name_reliable`, also list the reliable voucher codes as a comma-separated string, which must fit in one row.
    For large results, use `filter_reliable_campaigns` to get the same codes as a DataFrame.
    """
    structs = []
    for verdict, condition in VERDICT_CONDITIONS.items():
        code_list_sql = f"array_join(sort_array(collect_list(if({condition}, voucher_code, NULL))), ', ')"
        codes_sql = (
            code_list_sql
            if name_reliable and verdict.startswith("reliable")
            else "string(NULL)"
        )
        structs.append(
            f"struct('{verdict}' AS verdict, count_if({condition}) AS n_campaigns, {codes_sql} AS voucher_codes)"
        )
    counts = with_normality(t_tests, normality).selectExpr(
        f"array({', '.join(structs)}) AS verdicts"
    )
    return counts.selectExpr("inline(verdicts)")
