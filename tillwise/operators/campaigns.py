"""Revenue and ROI per campaign. Each campaign is identified by its voucher code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, count_distinct, expr, when

from tillwise.functions.numbers import round_for_display
from tillwise.functions.text import trimmed
from tillwise.operators.containment import containment_join
from tillwise.operators.ordering import top_k_rows
from tillwise.operators.quantiles import grouped_median
from tillwise.session import checkpoint

# A campaign counts as mall-funded if any of its fact rows is mall-funded.
CAMPAIGN_SOURCE_SQL = (
    "if(bool_or(campaign_source = 'mall'), 'mall', 'brand') AS campaign_source"
)

# Grouping sets for the spend profile. Each is a prefix of the previous one.
BY_VOUCHER = ("voucher_code", "campaign_source", "voucher_value")
BY_CODE = ("voucher_code",)
OVERALL = ()


def build_spend_profile(facts: DataFrame, *grains: tuple[str, ...]) -> DataFrame:
    """Aggregate counts and moments of spend at several grains in a single pass.

    The `grain` column holds the number of grouping keys. Groups with a constant amount get an exact mean and
    zero variance.
    """
    keys = max(grains, key=len)
    return facts.groupingSets([list(grain) for grain in grains], *keys).agg(
        expr(f"{len(keys)} - bit_count(grouping_id()) AS grain"),
        expr("count(*) AS n"),
        expr("count(amount) AS n_amounts"),
        expr("sum(amount) AS total"),
        expr("if(min(amount) = max(amount), min(amount), avg(amount)) AS mean"),
        expr("if(min(amount) = max(amount), 0d, var_pop(amount)) AS variance"),
        expr("bool_or(campaign_source = 'mall') AS mall"),
        expr("bool_or(campaign_source = 'brand') AS brand"),
    )


def overall_summary(profile: DataFrame) -> DataFrame:
    """Return one row with the mean and standard deviation of spend, plus fact and campaign counts.

    The profile must include the `BY_CODE` and `OVERALL` grains.
    """
    is_overall = f"grain = {len(OVERALL)}"
    is_by_code = f"grain = {len(BY_CODE)}"
    return profile.selectExpr(
        f"max(mean) FILTER (WHERE {is_overall}) AS overall_mean_revenue",
        f"max(sqrt(try_divide(variance * n_amounts, n_amounts - 1))) FILTER (WHERE {is_overall}) AS overall_std_revenue",
        "coalesce(max(n), 0) AS n_receipts",
        f"count(voucher_code) FILTER (WHERE {is_by_code}) AS n_campaigns",
        f"count(voucher_code) FILTER (WHERE {is_by_code} AND mall) AS n_mall_campaigns",
        f"count(voucher_code) FILTER (WHERE {is_by_code} AND brand) AS n_brand_campaigns",
    )


def compute_voucher_totals(facts: DataFrame) -> DataFrame:
    """Compute and checkpoint the row count and total amount per code, source and face value, as input for ROI."""
    return checkpoint(extract_voucher_totals(build_spend_profile(facts, BY_VOUCHER)))


def extract_voucher_totals(profile: DataFrame) -> DataFrame:
    """Extract the `compute_voucher_totals` result from a spend profile."""
    vouchers = profile.filter(f"grain = {len(BY_VOUCHER)} AND voucher_code IS NOT NULL")
    return vouchers.selectExpr(*BY_VOUCHER, "n", "total AS amount")


def campaign_roi(totals: DataFrame) -> DataFrame:
    """Compute each campaign's ROI (mean spend / median voucher value) from the output of `compute_voucher_totals`."""
    revenue = totals.groupBy("voucher_code").agg(
        expr(CAMPAIGN_SOURCE_SQL),
        F.sum("n").alias("n_redemptions"),
        F.sum("amount").alias("total_revenue"),
    )
    medians = grouped_median(totals, ["voucher_code"], "voucher_value", "n")
    campaign_roi = revenue.join(medians, "voucher_code", "left").selectExpr(
        *revenue.columns,
        "total_revenue / n_redemptions AS avg_revenue",
        "median AS voucher_value",
        "if(median > 0, total_revenue / n_redemptions / median, NULL) AS roi",
    )
    rounded_roi = round_for_display("roi")
    label = (
        when(rounded_roi > 1, "positive")
        .when(rounded_roi == 1, "break-even")
        .when(rounded_roi != 0, "negative")
    )
    return campaign_roi.withColumn("roi_label", label)


def _group_by_trimmed_code(df: DataFrame):
    cleaned = df.withColumn("voucher_code", trimmed("voucher_code")).filter(
        "voucher_code != ''"
    )
    return cleaned.groupBy("voucher_code", "campaign_source")


def find_related_campaigns(facts: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Match each trimmed code to significant regression levels by case-insensitive substring, in either direction."""
    raw_codes = facts.select("voucher_code").distinct()
    codes = checkpoint(
        raw_codes.select(trimmed("voucher_code").alias("voucher_code")).distinct()
    )
    codes = codes.filter("voucher_code != ''")
    levels = coefficients.filter("significant AND feature != 'const'").selectExpr(
        "substr(feature, 6) AS level"
    )
    matches = (
        containment_join(codes, levels)
        .groupBy("voucher_code")
        .agg(collect_list("level").alias("levels"))
    )
    return codes.join(matches, "voucher_code", "left").selectExpr(
        "voucher_code",
        "levels IS NOT NULL AS flagged",
        "sort_array(coalesce(levels, array())) AS matched_levels",
    )


def build_revenue_summary(
    facts: DataFrame, coefficients: DataFrame, match: str = "equal"
) -> DataFrame:
    """Aggregate revenue per trimmed code and source, flagging codes that are significant in the regression.

    With `match="substring"`, codes matched by `find_related_campaigns` are flagged too.
    """
    if match not in ("equal", "substring"):
        raise ValueError(f"codes match as equal or as substring, not as {match!r}")
    revenue = _group_by_trimmed_code(facts).agg(
        F.sum("amount").alias("total_amount"),
        avg("amount").alias("avg_amount"),
        count_distinct("receipt_no").alias("n_receipts"),
    )
    if match == "substring":
        related = find_related_campaigns(facts, coefficients).selectExpr(
            "voucher_code", "flagged AS significant"
        )
        return revenue.join(related, "voucher_code")
    flagged = revenue.withColumn("feature", expr("'camp_' || voucher_code"))
    flagged = flagged.join(
        coefficients.select("feature", "significant"), "feature", "left"
    )
    return flagged.drop("feature").fillna(False, ["significant"])


def top_campaigns(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` campaigns by ROI and the top `k` by revenue, from the output of `compute_voucher_totals`."""

    def build_ranking(name: str, campaigns: DataFrame) -> DataFrame:
        top_k = top_k_rows(
            campaigns.dropna(subset="value"),
            k,
            round_for_display("value").desc(),
            "voucher_code",
            "campaign_source",
        )
        return top_k.selectExpr(
            f"'{name}' AS ranking",
            "position",
            "voucher_code",
            "campaign_source",
            "value",
        )

    by_roi = build_ranking(
        "roi", campaign_roi(totals).withColumnRenamed("roi", "value")
    )
    return by_roi.union(
        build_ranking(
            "revenue",
            _group_by_trimmed_code(totals).agg(F.sum("amount").alias("value")),
        )
    )
