"""Queries that clean member transactions."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning
from tillwise.operators.cleaning import CleaningRules, OutlierRule
from tillwise.operators.sketches import compute_approx_fences
from tillwise.session import run_concurrently
from tillwise.sources.raw import RawTables
from tillwise.sources.schemas import MEMBER_TRANSACTIONS

NUMERIC_COLUMNS = ("amount", "points_earned")
TEXT_COLUMNS = ("receipt_no", "outlet_name", "transaction_type")


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).required(MEMBER_TRANSACTIONS)


def _cap_transaction_outliers(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    transactions = _transactions(spark, data_dir).select(
        "sr_no", "receipt_no", *NUMERIC_COLUMNS
    )
    return cleaning.cap_outliers(transactions, NUMERIC_COLUMNS, OutlierRule(method))


def impute_transaction_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text columns and impute missing numbers, with one output column per strategy (zero, mean, median)."""
    transactions = _transactions(spark, data_dir)
    strategies = ("zero", "mean", "median")
    fills_by_strategy = run_concurrently(
        spark,
        *(
            partial(cleaning.fill_values, transactions, NUMERIC_COLUMNS, strategy)
            for strategy in strategies
        ),
    )
    imputed_columns = (
        cleaning.fill_non_finite(column, fill_values[column]).alias(
            f"{prefix}_{strategy}"
        )
        for column, prefix in zip(NUMERIC_COLUMNS, ("amount", "points"))
        for strategy, fill_values in zip(strategies, fills_by_strategy)
    )
    return cleaning.clean_text(
        cleaning.drop_blank_rows(transactions), TEXT_COLUMNS
    ).select("sr_no", *TEXT_COLUMNS, *imputed_columns)


def cap_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap amounts and points at 1.5 interquartile ranges beyond their quartiles."""
    return _cap_transaction_outliers(spark, data_dir, "iqr")


def cap_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap amounts and points at 1.5 standard deviations from their means."""
    return _cap_transaction_outliers(spark, data_dir, "zscore")


def winsorise_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip amounts and points to their 1.5th and 98.5th percentiles."""
    return _cap_transaction_outliers(spark, data_dir, "percentile")


def drop_unclean_transactions(
    spark: SparkSession,
    data_dir: str,
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
    text_columns: Sequence[str] = TEXT_COLUMNS,
    outlier_rule: OutlierRule = OutlierRule(),
) -> DataFrame:
    """Apply strict cleaning: drop transactions with missing values, then drop outliers."""
    strict_rules = CleaningRules(
        "drop_row", "drop_row", replace(outlier_rule, action="drop_row")
    )
    return cleaning.clean(
        _transactions(spark, data_dir).select("sr_no", *text_columns, *numeric_columns),
        numeric_columns,
        text_columns,
        strict_rules,
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles and outlier fences used for cleaning in a single pass."""
    return compute_approx_fences(_transactions(spark, data_dir), NUMERIC_COLUMNS)
