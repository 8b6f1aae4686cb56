"""The campaign fact table: one row per voucher redemption and transaction pair, joined on receipt number."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from tillwise.errors import MissingInputError
from tillwise.functions.dates import format_month_label, month_start, parse_timestamp
from tillwise.functions.numbers import finite_or_null, parse_decimal
from tillwise.functions.text import trimmed
from tillwise.functions.vouchers import (
    EXCLUDED_VOUCHERS,
    Exclusions,
    is_excluded,
    extract_voucher_value,
)
from tillwise.operators.skew import ROW_ID, skew_join
from tillwise.sources.schemas import CAMPAIGN_FACT, REDEMPTION_COLUMNS

SOURCES = ("mall", "brand")
FACT_COLUMNS = tuple(CAMPAIGN_FACT.columns)
PAYMENT_COLUMNS = ("amount", "transaction_type", "points_earned")
# Load outcome of a redemption-transaction pair: the first rule that filters it out, or `fact` if it is kept.
OUTCOMES = ("blank", "excluded", "no_amount", "fact")

_HAS_AMOUNT = "amount != 0 AND abs(amount) < double('inf')"
_IS_BLANK = " AND ".join(f"{column} IS NULL" for column in REDEMPTION_COLUMNS)


def union_sources(mall: DataFrame | None, brand: DataFrame | None) -> DataFrame:
    """Union mall and brand redemptions, tagging each row with `campaign_source`. At least one input is required."""
    inputs = {
        source: df for source, df in zip(SOURCES, (mall, brand)) if df is not None
    }
    if not inputs:
        raise MissingInputError("there are neither mall nor brand redemptions")
    tagged = (
        df.withColumn("campaign_source", lit(source)) for source, df in inputs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def parse_redemptions(redemptions: DataFrame) -> DataFrame:
    """Parse the voucher value, date and receipt number of unioned redemptions. Extra columns pass through."""
    parsed = redemptions.withColumns(
        {
            "voucher_value": parse_decimal("voucher_value"),
            "redeemed_at": parse_timestamp("redeem_date", day_first=True),
            "receipt_no": trimmed("receipt_no"),
        }
    )
    return parsed.withColumn("month_start", month_start(col("redeemed_at"))).drop(
        "redeem_date"
    )


def eligible_redemptions(
    redemptions: DataFrame, exclusions: Exclusions = EXCLUDED_VOUCHERS
) -> DataFrame:
    """Parse redemptions and keep those that have a receipt number and are not excluded."""
    parsed = parse_redemptions(redemptions).filter("receipt_no != ''")
    return parsed.filter(~is_excluded("voucher_code", "voucher_value", exclusions))


def _prepare_payments(transactions: DataFrame) -> DataFrame:
    points = (
        finite_or_null("points_earned")
        if "points_earned" in transactions.columns
        else lit(None).cast("double")
    )
    receipt_no = trimmed("receipt_no").alias("receipt_no")
    payments = transactions.select(
        receipt_no, "amount", "transaction_type", points.alias("points_earned")
    )
    return payments.filter("receipt_no != ''")


def eligible_payments(transactions: DataFrame) -> DataFrame:
    """Select the join key and payment columns of transactions with a receipt number and a finite, non-zero amount."""
    return _prepare_payments(transactions.filter(_HAS_AMOUNT))


def _select_fact_columns(joined: DataFrame) -> DataFrame:
    extra_columns = [column for column in joined.columns if column not in FACT_COLUMNS]
    return joined.withColumn("month_year", format_month_label("month_start")).select(
        *FACT_COLUMNS, *extra_columns
    )


def join_redemptions_to_payments(
    redemptions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build fact rows from redemptions and payments that have already been filtered for eligibility."""
    return _select_fact_columns(skew_join(redemptions, payments, "receipt_no"))


def campaign_facts(
    redemptions: DataFrame,
    transactions: DataFrame | None,
    exclusions: Exclusions = EXCLUDED_VOUCHERS,
) -> DataFrame:
    """Build the fact table, appending any extra columns from the unioned redemptions.

    Both sides are filtered and projected before the single shuffle. This removes blank receipt numbers, and any
    remaining hot keys are salted. If `transactions` is None, every non-blank redemption is kept with a null amount.
    """
    if transactions is None:
        return (
            classify_redemption_pairs(redemptions, None)
            .filter("outcome = 'fact'")
            .drop("outcome")
        )
    prepare_redemptions = partial(eligible_redemptions, exclusions=exclusions)
    return _select_fact_columns(
        skew_join(
            redemptions,
            transactions,
            "receipt_no",
            "inner",
            prepare_redemptions,
            eligible_payments,
        )
    )


def classify_redemption_pairs(
    redemptions: DataFrame,
    transactions: DataFrame | None,
    exclusions: Exclusions = EXCLUDED_VOUCHERS,
) -> DataFrame:
    """Left join redemptions to transactions on receipt number and label each row with its `outcome`.

    Rows with outcome `fact` match `campaign_facts`, so one join yields both the facts and the dropped row counts.
    """

    def prepare_redemptions(df: DataFrame) -> DataFrame:
        return parse_redemptions(
            df.selectExpr("*", f"if({_IS_BLANK}, 'blank', 'fact') AS outcome")
        )

    if transactions is None:
        null_payment_columns = {
            name: lit(None).cast(CAMPAIGN_FACT.columns[name])
            for name in PAYMENT_COLUMNS
        }
        return _select_fact_columns(
            prepare_redemptions(redemptions.drop(ROW_ID)).withColumns(
                null_payment_columns
            )
        )
    outcome = (
        when(expr("outcome = 'blank'"), "blank")
        .when(is_excluded("voucher_code", "voucher_value", exclusions), "excluded")
        .otherwise(expr(f"if({_HAS_AMOUNT}, 'fact', 'no_amount')"))
    )
    joined = skew_join(
        redemptions,
        transactions,
        "receipt_no",
        "left",
        prepare_redemptions,
        _prepare_payments,
    )
    return _select_fact_columns(joined.withColumn("outcome", outcome))


def count_load_outcomes(
    redemptions: DataFrame,
    transactions: DataFrame | None,
    *keys: str,
    exclusions: Exclusions = EXCLUDED_VOUCHERS,
) -> DataFrame:
    """Count the rows read, dropped by each rule and kept by the load, grouped by `keys`.

    Both sides are pre-aggregated per receipt before the join to avoid shuffling individual rows.
    """
    exclusion_condition = is_excluded("voucher_code", "value", exclusions) & lit(
        transactions is not None
    )
    parsed = redemptions.withColumn("value", parse_decimal("voucher_value"))
    redemption_counts = parsed.groupBy(
        *keys, trimmed("receipt_no").alias("receipt_no")
    ).agg(
        expr("count(*) AS n_read"),
        expr(f"count_if({_IS_BLANK}) AS n_blank"),
        count_if(exclusion_condition).alias("n_excluded"),
    )
    if transactions is None:
        receipt_counts = redemption_counts.selectExpr(
            "*", "1 AS n_payments", "1 AS n_amounts"
        )
    else:
        aggregates = expr("count(*) AS n_payments"), expr(
            f"count_if({_HAS_AMOUNT}) AS n_amounts"
        )
        payment_counts = (
            _prepare_payments(transactions).groupBy("receipt_no").agg(*aggregates)
        )
        receipt_counts = redemption_counts.join(
            payment_counts, "receipt_no", "left"
        ).fillna({"n_payments": 1, "n_amounts": 0})
    n_eligible = "(n_read - n_blank - n_excluded)"
    return (
        receipt_counts.groupBy(*keys)
        .agg(
            expr("sum(n_read) AS rows_read"),
            expr("sum(n_blank) AS blank_rows"),
            expr("sum((n_read - n_blank) * n_payments) AS joined_rows"),
            expr("sum(n_excluded * n_payments) AS excluded_rows"),
            expr(f"sum({n_eligible} * (n_payments - n_amounts)) AS no_amount_rows"),
            expr(f"sum({n_eligible} * n_amounts) AS fact_rows"),
        )
        .fillna(0)
    )


def build_load_audit(
    redemptions: DataFrame,
    transactions: DataFrame | None,
    exclusions: Exclusions = EXCLUDED_VOUCHERS,
) -> DataFrame:
    """Report row counts by load outcome for each funding source, plus the distinct outlets and codes in its facts."""
    keys = ("campaign_source", "outlet_name", "voucher_code")
    group_counts = count_load_outcomes(
        redemptions, transactions, *keys, exclusions=exclusions
    )
    source_counts = group_counts.groupBy("campaign_source").agg(
        *(
            F.sum(column).alias(column)
            for column in group_counts.columns
            if column not in keys
        ),
        expr("count(DISTINCT if(fact_rows > 0, outlet_name, NULL)) AS n_outlets"),
        expr(
            "count(DISTINCT if(fact_rows > 0, voucher_code, NULL)) AS n_voucher_codes"
        ),
    )
    sources = redemptions.sparkSession.sql(
        f"SELECT explode(array{SOURCES}) AS campaign_source"
    )
    return sources.join(source_counts, "campaign_source", "left").fillna(0)


def summarise_voucher_codes(redemptions: DataFrame) -> DataFrame:
    """Return each voucher code with its redemption count and the face value parsed from the code."""
    code_counts = (
        redemptions.filter("voucher_code IS NOT NULL").groupBy("voucher_code").count()
    )
    return code_counts.select(
        "voucher_code",
        extract_voucher_value("voucher_code").alias("code_value"),
        col("count").alias("n_redemptions"),
    )
