"""Build facts incrementally from deliveries, where a redemption and its transaction may arrive arbitrarily far apart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from tillwise.operators.facts import (
    PAYMENT_COLUMNS,
    eligible_payments,
    eligible_redemptions,
    join_redemptions_to_payments,
)
from tillwise.operators.skew import ROW_ID, with_row_id
from tillwise.session import exists, resolve_hadoop_path, stage
from tillwise.sources.indexed_log import IndexedLog
from tillwise.sources.schemas import CAMPAIGN_FACT

MONTH_KEY = "coalesce(date_format(month_start, 'yyyy-MM'), 'undated')"


def union_delivery_rows(redemptions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union the eligible redemptions and payments, tagged by `side`. Also supports streaming DataFrames."""
    sides = {
        "redemption": eligible_redemptions(redemptions),
        "payment": eligible_payments(transactions),
    }
    redemption_rows, payment_rows = (
        df.withColumn("side", lit(side)) for side, df in sides.items()
    )
    return redemption_rows.unionByName(payment_rows, allowMissingColumns=True)


def _select_redemptions(df: DataFrame) -> DataFrame:
    return df.filter("side = 'redemption'").drop("side", *PAYMENT_COLUMNS)


def _select_payments(df: DataFrame) -> DataFrame:
    return df.filter("side = 'payment'").select("receipt_no", *PAYMENT_COLUMNS, ROW_ID)


def _select_counterpart_keys(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "if(side = 'payment', 'redemption ', 'payment ') || receipt_no AS partner"
    )


class DeliveryLog:
    """Log of all delivered rows. Matches can arrive arbitrarily late, so rows are stored in a table, not in join state."""

    def __init__(self, spark: SparkSession, base_dir: str):
        column_defs = (
            f"{name} {data_type}"
            for name, data_type in CAMPAIGN_FACT.columns.items()
            if name != "month_year"
        )
        index_keys = {
            "receipt": "side || ' ' || receipt_no",
            "month": f"side || ' ' || {MONTH_KEY}",
        }
        self._log = IndexedLog(
            spark, base_dir, f"{', '.join(column_defs)}, side string", index_keys
        )

    def receive(self, delivery_id: str | int, df: DataFrame) -> DataFrame:
        """Idempotently append `union_delivery_rows` output under `delivery_id` and return the facts involving those rows.

        Files from earlier deliveries are read only if they contain a match for one of the new rows.
        """
        new_rows = with_row_id(self._log.append(delivery_id, df))
        existing_rows = self._log.matching(
            "receipt", _select_counterpart_keys(new_rows), without_part=delivery_id
        )
        new_redemption_facts = join_redemptions_to_payments(
            _select_redemptions(new_rows),
            _select_payments(existing_rows.union(new_rows)),
        )
        return new_redemption_facts.union(
            join_redemptions_to_payments(
                _select_redemptions(existing_rows), _select_payments(new_rows)
            )
        )

    def names(self) -> list[str]:
        return self._log.parts()

    def compact(self, batch_id: int) -> None:
        self._log.compact(batch_id)

    def facts_in(self, month_keys: list[str]) -> DataFrame:
        """Return all facts for the given months, reading only the files that contain their redemptions or payments."""
        lookup_keys = explode(
            lit([f"redemption {key}" for key in month_keys]).cast("array<string>")
        )
        candidates = self._log.matching(
            "month", self._log.spark.range(1, numPartitions=1).select(lookup_keys)
        )
        redemptions = stage(
            candidates.filter("side = 'redemption'").filter(
                expr(MONTH_KEY).isin(month_keys)
            )
        )
        return join_redemptions_to_payments(
            _select_redemptions(redemptions),
            _select_payments(
                self._log.matching("receipt", _select_counterpart_keys(redemptions))
            ),
        )


class MonthlyFactTable:
    """A fact table partitioned by month and updated by overwriting only the partitions that a delivery affects."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.path = f"{base_dir}/facts"
        self._deliveries = DeliveryLog(spark, f"{base_dir}/deliveries")

    def merge(
        self, delivery_id: str, redemptions: DataFrame, transactions: DataFrame
    ) -> list[str]:
        """Merge a delivery and return the month keys of the overwritten partitions.

        Partitions are rebuilt from the delivery log rather than from their existing files, so the merge is
        idempotent and safe to retry after a failure at any point. On the initial load, the delivery's facts
        make up the whole table, so they are written directly without another log lookup.
        """
        new_facts = self._deliveries.receive(
            delivery_id, union_delivery_rows(redemptions, transactions)
        )
        if self._deliveries.names() == [delivery_id] and not self._stored_months():
            self._replace_months(new_facts)
            return self._stored_months()
        affected_months = sorted(
            key for (key,) in new_facts.selectExpr(MONTH_KEY).distinct().collect()
        )
        self._replace_months(self._deliveries.facts_in(affected_months))
        return affected_months

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(f"{CAMPAIGN_FACT.ddl}, month_key string")
        return (
            reader.parquet(self.path)
            if exists(self._spark, self.path)
            else reader.parquet()
        )

    def totals(self) -> DataFrame:
        return (
            self.read()
            .groupBy("month_key")
            .agg(count("*").alias("n_facts"), F.sum("amount").alias("total_amount"))
        )

    def _replace_months(self, facts: DataFrame) -> None:
        with_month_key = facts.withColumn("month_key", expr(MONTH_KEY))
        writer = with_month_key.hint("rebalance", "month_key").write.partitionBy(
            "month_key"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def _stored_months(self) -> list[str]:
        file_system, pattern = resolve_hadoop_path(
            self._spark, f"{self.path}/month_key=*"
        )
        partition_dirs = (
            status.getPath().getName()
            for status in file_system.globStatus(pattern) or ()
        )
        return sorted(
            partition_dir.removeprefix("month_key=") for partition_dir in partition_dirs
        )
