"""Linear regression of spend on campaign indicators.

With only indicator variables, the least-squares fit for each level is its mean. The whole model therefore follows
from a count, a mean and a sum of squares per level: one aggregation over the facts, and no design matrix.
"""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    lit,
    nullif,
    struct,
    when,
)

from tillwise.functions.numbers import finite_or_null, round_for_display, round_columns
from tillwise.functions.text import trimmed
from tillwise.operators import model_checks
from tillwise.operators.model_checks import (
    COEFFICIENT_COLUMNS,
    CV_COLUMNS,
    FIT_COLUMNS,
    MIN_OBSERVATIONS,
)
from tillwise.session import checkpoint, stage

log = logging.getLogger(__name__)

MAX_CAMPAIGNS = 67
NUM_FOLDS = 3
POOLED_LEVEL = "other"

# The fact columns needed for fitting, residuals and cross-validation.
MODEL_COLUMNS = ("campaign_source", "sr_no", "receipt_no", "voucher_code", "amount")


class CampaignModel:
    """Regression with one level for each of the `max_campaigns` most frequent campaigns, and one pooled level.

    With None, every campaign is a level and only facts without a code are pooled. `levels` is then not broadcast.
    """

    def __init__(self, facts: DataFrame, max_campaigns: int | None = MAX_CAMPAIGNS):
        self.facts = facts.filter("amount IS NOT NULL")
        self._is_bounded = max_campaigns is not None
        code_stats = checkpoint(
            self.facts.groupBy(trimmed("voucher_code").alias("voucher_code")).agg(
                expr("count(*) AS n"),
                expr(
                    "if(min(amount) = max(amount), min(amount), avg(amount)) AS code_mean"
                ),
                expr("if(min(amount) = max(amount), 0d, var_pop(amount)) AS variance"),
            )
        )
        code = trimmed("voucher_code")
        has_own_level = code != ""
        if self._is_bounded:
            top_codes = (
                code_stats.filter(has_own_level)
                .orderBy(desc("n"), "voucher_code")
                .limit(max_campaigns)
            )
            has_own_level = code.isin([row.voucher_code for row in top_codes.collect()])
        self.level: Column = when(has_own_level, code).otherwise(POOLED_LEVEL)
        code_stats = code_stats.withColumn("level", self.level)
        self.pooled = _get_pooled_level_stats(code_stats)
        self.levels, self.n_obs = _compute_level_stats(code_stats, self.pooled)
        log.info(
            "%d codes and %d facts share the level %r",
            self.pooled.n_codes,
            self.pooled.n,
            POOLED_LEVEL,
        )

    def pooling(self) -> DataFrame:
        """Return one row with the number of codes and facts in the pooled level."""
        counts = (
            f"{self.pooled.n_codes}L AS n_pooled_codes",
            f"{self.pooled.n}L AS n_pooled_facts",
        )
        return self.facts.sparkSession.range(1, numPartitions=1).selectExpr(*counts)

    def _lookup(self, per_level: DataFrame) -> DataFrame:
        return broadcast(per_level) if self._is_bounded else per_level

    def coefficients(self) -> DataFrame:
        """Return each standardised indicator's effect relative to the base level, whose row holds the intercept."""
        scaled = self.levels.selectExpr(
            "*",
            "sqrt(n / n_obs * (1 - n / n_obs)) AS scale",
            "if(sse > 0, sqrt(sse / (n_obs - n_terms)), NULL) AS sigma",
        )
        estimates = scaled.selectExpr(
            "if(level = base_level, 'const', 'camp_' || level) AS feature",
            "if(level = base_level, grand_mean, scale * (mean - base_mean)) AS coef",
            "sigma * if(level = base_level, sqrt(1 / n_obs), scale * sqrt(1 / n + 1 / base_n)) AS std_err",
            "n_obs - n_terms AS df",
        )
        return model_checks.with_t_tests(estimates).select(*COEFFICIENT_COLUMNS)

    def _scored(self) -> DataFrame:
        fitted = self.levels.selectExpr(
            "level",
            "mean AS fitted",
            "if(sse > 0, sqrt(sse / (n_obs - 1)), 1d) AS unit",
        )
        return (
            self.facts.withColumn("level", self.level)
            .join(self._lookup(fitted), "level")
            .selectExpr(
                "campaign_source",
                "sr_no",
                "receipt_no",
                "level",
                "amount",
                "fitted",
                "amount - fitted AS residual",
                "(amount - fitted) / unit AS std_resid",
            )
        )

    def residuals(self) -> DataFrame:
        """Return every fact with its fitted value, residual and standardised residual."""
        return self._scored().withColumns(
            round_columns("residual", "std_resid", decimals=10)
        )

    def fit(self) -> DataFrame:
        """Return one row of fit statistics, with Durbin-Watson computed over the facts in export order."""
        explained_ss = "sum(n * pow(mean - grand_mean, 2))"
        sums = self.levels.groupBy("n_obs", "n_terms", "sse").agg(
            expr(f"sse + {explained_ss} AS sst")
        )
        residuals = self._scored().select("campaign_source", "sr_no", "residual")
        autocorrelation = model_checks.durbin_watson(
            residuals, desc("campaign_source"), asc_nulls_last("sr_no")
        )
        statistics = model_checks.with_fit_statistics(sums).withColumn(
            "dw_stat", autocorrelation.scalar()
        )
        rounded_cols = (
            round_for_display(finite_or_null(name)).alias(name)
            for name in (*FIT_COLUMNS, "dw_stat")
        )
        return statistics.select(
            "n_obs", expr("int(n_terms) AS n_levels"), *rounded_cols
        ).withColumn("dw_ok", model_checks.is_uncorrelated("dw_stat"))

    def held_out_predictions(self, facts_with_folds: DataFrame) -> DataFrame:
        """Predict each fact from `stage_cv_folds` as its level's out-of-fold mean, or else the overall one."""
        with_levels = facts_with_folds.withColumn("level", self.level)

        def agg_out_of_fold(agg_sql: str) -> Column:
            return array(
                *(
                    expr(f"{agg_sql} FILTER (WHERE fold != {fold})")
                    for fold in range(NUM_FOLDS)
                )
            )

        agg_exprs = agg_out_of_fold("sum(amount)").alias("totals"), agg_out_of_fold(
            "count(*)"
        ).alias("counts")
        per_level = checkpoint(with_levels.groupBy("level").agg(*agg_exprs))
        means = (
            f"coalesce(try_divide(sum(totals[{fold}]), sum(counts[{fold}])), 0d)"
            for fold in range(NUM_FOLDS)
        )
        overall_means = lit(list(per_level.selectExpr(*means).first()))
        predicted = coalesce(
            expr("try_divide(totals[fold], counts[fold])"), overall_means[col("fold")]
        )
        joined = with_levels.filter(lit(self.n_obs >= MIN_OBSERVATIONS)).join(
            self._lookup(per_level), "level"
        )
        return joined.select(
            "campaign_source",
            "sr_no",
            "level",
            "amount",
            "fold",
            predicted.alias("predicted"),
        )


def _weighted_mean_sql(mean_col: str) -> str:
    """Return SQL for the mean of group means, weighted by `n`. The result is exact when all group means are equal."""
    return f"if(min({mean_col}) = max({mean_col}), min({mean_col}), sum(n * {mean_col}) / sum(n))"


def _get_pooled_level_stats(code_stats: DataFrame) -> Row:
    agg_exprs = (
        "count_if(voucher_code != '') AS n_codes",
        "coalesce(sum(n), 0) AS n",
        f"{_weighted_mean_sql('code_mean')} AS mean",
    )
    return (
        code_stats.filter(col("level") == POOLED_LEVEL).selectExpr(*agg_exprs).first()
    )


def _compute_level_stats(code_stats: DataFrame, pooled: Row) -> tuple[DataFrame, int]:
    """Return each level's count and mean with the model totals (empty if too few facts), and the fact count."""
    is_pooled = col("level") == POOLED_LEVEL
    size = lit(pooled.n).cast("bigint")
    mean = lit(pooled.mean).cast("double")
    merged = code_stats.withColumns(
        {
            "size": when(is_pooled, size).otherwise(col("n")),
            "mean": when(is_pooled, mean).otherwise(col("code_mean")),
        }
    )
    totals = merged.selectExpr(
        "coalesce(sum(n), 0) AS n_obs",
        f"count_if(level != '{POOLED_LEVEL}') + {int(pooled.n > 0)} AS n_terms",
        "sum(n * (variance + pow(code_mean - mean, 2))) AS sse",
        f"{_weighted_mean_sql('mean')} AS grand_mean",
        "min(level) AS base_level",
        "min_by(size, level) AS base_n",
        "min_by(mean, level) AS base_mean",
    )
    totals_row = totals.first()
    levels = merged.filter(~is_pooled).select("level", "n", "mean")
    if pooled.n:
        levels = levels.union(
            code_stats.sparkSession.range(1, numPartitions=1).select(
                lit(POOLED_LEVEL), size, mean
            )
        )
    levels = levels.withColumns(
        {name: lit(totals_row[name]).cast(dtype) for name, dtype in totals.dtypes}
    )
    return levels.filter(f"n_obs >= {MIN_OBSERVATIONS}"), totals_row.n_obs


def stage_cv_folds(facts: DataFrame) -> DataFrame:
    """Split the facts into three folds and stage the result, as cross-validation reads it several times."""
    return stage(
        model_checks.with_folds(
            facts.filter("amount IS NOT NULL").select(*MODEL_COLUMNS), NUM_FOLDS
        )
    )


def cross_validate(
    facts: DataFrame, max_campaigns: int | None = MAX_CAMPAIGNS
) -> DataFrame:
    """Return every fact with its held-out prediction and the error metrics averaged over the folds."""
    facts_with_folds = stage_cv_folds(facts)
    predictions = CampaignModel(facts_with_folds, max_campaigns).held_out_predictions(
        facts_with_folds
    )
    cv_errors = model_checks.compute_cv_errors(predictions, "amount").first()
    return predictions.withColumns(
        {name: lit(cv_errors[name]).cast("double") for name in CV_COLUMNS}
    )


def top_coefficients(coefficients: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` coefficients including ties, ranked separately for all campaigns and for significant ones."""
    exploded = coefficients.filter("feature != 'const'").selectExpr(
        "explode(if(significant, array(false, true), array(false))) AS significant_only",
        "feature",
        "coef",
    )
    rank = "rank() OVER (PARTITION BY significant_only ORDER BY round(coef, 8) DESC) AS coef_rank"
    return exploded.selectExpr("*", rank).filter(f"coef_rank <= {k}")


def build_model_summary(
    fit_stats: DataFrame, cv_errors: DataFrame, coefficients: DataFrame
) -> DataFrame:
    """Extend the `fit_stats` row with the cross-validation errors and a sentence listing the significant predictors."""
    predictors = coefficients.agg(
        nullif(model_checks.significant_predictors(), lit(""))
    ).scalar()
    sentence = concat(
        lit("Significant predictors of spend, with their signs: "), predictors, lit(".")
    )
    summary = fit_stats.withColumn(
        "errors", cv_errors.select(struct(*CV_COLUMNS)).scalar()
    )
    return summary.select(
        *fit_stats.columns,
        "errors.*",
        coalesce(sentence, lit("No predictor is significant.")).alias("insight"),
    )
