"""User-selected fact filters and the available filter options."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from tillwise.operators.ordering import with_position


@dataclass(frozen=True)
class FactFilter:
    """Keeps facts that match every non-empty list of values. Values are compared without normalisation."""

    sources: Sequence[str] = ()
    outlets: Sequence[str] = ()
    months: Sequence[str] = ()
    campaigns: Sequence[str] = ()

    def passes(self) -> Column:
        values_by_column = {
            "campaign_source": self.sources,
            "outlet_name": self.outlets,
            "month_year": self.months,
            "voucher_code": self.campaigns,
        }
        predicate = lit(True)
        for column, values in values_by_column.items():
            if values:
                predicate &= col(column).isin(list(values))
        return predicate

    def apply(self, facts: DataFrame) -> DataFrame:
        return facts.filter(self.passes())


def get_filter_options(
    facts: DataFrame, fact_filter: FactFilter = FactFilter()
) -> DataFrame:
    """Return each dimension's distinct values, numbered for display. The other three filters restrict campaigns."""
    with_campaign = facts.withColumn(
        "campaign",
        when(replace(fact_filter, campaigns=()).passes(), col("voucher_code")),
    )
    options = with_campaign.selectExpr(
        """
        stack(4, 'source', campaign_source, date(NULL), 'outlet', outlet_name, date(NULL),
                 'month', month_year, month_start, 'campaign', campaign, date(NULL)) AS (dimension, value, month)"""
    )
    numbered = with_position(
        options.filter("value IS NOT NULL").distinct(), "dimension", "month", "value"
    )
    dimension_offsets = numbered.groupBy("dimension").agg(
        F.min("position").alias("start")
    )
    return numbered.join(broadcast(dimension_offsets), "dimension").selectExpr(
        "dimension", "value", "position - start + 1 AS position"
    )
