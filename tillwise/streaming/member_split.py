"""Member and non-member sales per shop, updated incrementally from tenant sales reports and adjustments."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.member_sales import (
    SHOP_MONTH_KEYS,
    aggregate_member_spend,
    prepare_sales,
    aggregate_reported_sales,
    split_by_shop,
)
from tillwise.sources.storage import UpsertTable
from tillwise.streaming.base import StreamingTable


class LiveMemberSplit(StreamingTable):
    """Aggregate a stream of raw sales reports and split the totals into member and non-member sales.

    The streaming state is one running total per shop and month, and only these totals are persisted.
    Member spend is joined from the fact table at read time, so the split also reflects reloaded facts.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_path: str, facts_df: DataFrame):
        super().__init__(spark, base_path)
        self._facts = facts_df
        schema = "shop_name string, month_start date, gto_amount double"
        self._reported = UpsertTable(
            spark, f"{base_path}/split", schema, tuple(SHOP_MONTH_KEYS)
        )

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        return aggregate_reported_sales(prepare_sales(reports_df))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._reported.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return split_by_shop(self._reported.read(), aggregate_member_spend(self._facts))
