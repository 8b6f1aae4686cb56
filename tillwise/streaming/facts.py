"""Incrementally update the fact table and its monthly totals as redemptions and transactions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from tillwise.functions.text import trimmed
from tillwise.operators import drop_null_months
from tillwise.operators.facts import eligible_payments, eligible_redemptions
from tillwise.operators.skew import skew_join
from tillwise.plans.deliveries import DeliveryLog, union_delivery_rows
from tillwise.sources.indexed_log import IndexedLog
from tillwise.sources.indexed_table import IndexedTable
from tillwise.sources.schemas import CAMPAIGN_FACT
from tillwise.sources.storage import PartLog, UpsertTable
from tillwise.streaming.base import StreamingTable

SOURCE_MONTH_KEYS = ("campaign_source", "month_start")
_RECEIPT_KEY_EXPR = "concat_ws(' ', campaign_source, month_start, receipt_no)"


class LiveFacts(StreamingTable):
    """Join a stream of unioned redemptions with a transaction stream. Each batch appends the newly matched pairs."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._deliveries = DeliveryLog(spark, f"{folder}/deliveries")
        self._facts = PartLog(spark, f"{folder}/facts", CAMPAIGN_FACT.ddl)

    def prepare(self, redemptions: DataFrame, transactions: DataFrame) -> DataFrame:
        return union_delivery_rows(redemptions, transactions)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._deliveries.compact(batch_id)
        self._facts.compact(batch_id)
        self._facts.append(batch_id, self._deliveries.receive(batch_id, batch_df))

    def read(self) -> DataFrame:
        return self._facts.read()


class LiveMonthlySpend(StreamingTable):
    """Aggregate monthly spend from a stream of unioned redemptions joined to static transactions.

    A log of previously seen receipts keeps the distinct receipt count exact. Transaction files are indexed by
    receipt number once, so each batch reads only the files that contain its receipts.
    """

    def __init__(self, spark: SparkSession, folder: str, transactions: DataFrame):
        super().__init__(spark, folder)
        self._transactions = IndexedTable(
            transactions, trimmed("receipt_no"), f"{folder}/transaction_index"
        )
        source_month_ddl = "campaign_source string, month_start date"
        totals_ddl = f"{source_month_ddl}, n_facts bigint, total_amount double"
        self._arrivals = PartLog(
            spark, f"{folder}/arrivals", f"{source_month_ddl}, receipt_no string"
        )
        receipts_ddl = f"{totals_ddl}, receipt_no string"
        index_keys = {"receipt": _RECEIPT_KEY_EXPR}
        self._receipts = IndexedLog(
            spark, f"{folder}/receipts", receipts_ddl, index_keys
        )
        self._months = UpsertTable(
            spark,
            f"{folder}/months",
            f"{totals_ddl}, txn_count bigint",
            SOURCE_MONTH_KEYS,
        )

    def prepare(self, redemptions: DataFrame) -> DataFrame:
        return drop_null_months(eligible_redemptions(redemptions))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = [*SOURCE_MONTH_KEYS, "receipt_no"]
        self._receipts.compact(batch_id)
        self._arrivals.compact(batch_id)
        batch_df = self._arrivals.append(batch_id, batch_df.select(*key_cols))
        payments_df = eligible_payments(
            self._transactions.matching(batch_df.select("receipt_no"))
        )
        grouped_facts = skew_join(batch_df, payments_df, "receipt_no").groupBy(
            *key_cols
        )
        receipts_df = self._receipts.append(
            batch_id,
            grouped_facts.agg(
                count("*").alias("n_facts"), F.sum("amount").alias("total_amount")
            ),
        )
        seen_df = self._receipts.matching(
            "receipt",
            receipts_df.selectExpr(f"{_RECEIPT_KEY_EXPR} AS receipt"),
            batch_id,
        )
        new_receipts_df = receipts_df.join(seen_df, key_cols, "left_anti")
        partial_totals_df = (
            self._months.read(before=batch_id)
            .selectExpr("*", "false AS changed")
            .union(
                receipts_df.selectExpr(
                    *SOURCE_MONTH_KEYS, "n_facts", "total_amount", "0L", "true"
                )
            )
            .union(
                new_receipts_df.selectExpr(*SOURCE_MONTH_KEYS, "0L", "0d", "1L", "true")
            )
        )
        sums = (
            F.sum(measure).alias(measure)
            for measure in ("n_facts", "total_amount", "txn_count")
        )
        monthly_df = partial_totals_df.groupBy(*SOURCE_MONTH_KEYS).agg(
            *sums, bool_or("changed").alias("changed")
        )
        self._months.upsert(monthly_df.filter("changed").drop("changed"), batch_id)

    def read(self) -> DataFrame:
        return self._months.read().selectExpr(
            *SOURCE_MONTH_KEYS,
            "n_facts",
            "total_amount",
            "total_amount / n_facts AS avg_amount",
            "txn_count",
        )
