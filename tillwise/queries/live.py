"""Streaming queries. Rerunning a query with the same `out_dir` processes only new data."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.facts import union_sources
from tillwise.queries import facts_in, resolve_output_folder
from tillwise.sources import schemas
from tillwise.sources.inbox import read_folder_stream
from tillwise.sources.raw import RawTables
from tillwise.streaming.facts import LiveFacts, LiveMonthlySpend
from tillwise.streaming.inbox import InboxIngestionLog
from tillwise.streaming.member_split import LiveMemberSplit


def _read_redemption_stream(raw: RawTables) -> DataFrame:
    return union_sources(
        raw.stream(schemas.MALL_REDEMPTIONS), raw.stream(schemas.BRAND_REDEMPTIONS)
    )


def stream_campaign_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the fact table, handling late-arriving data on either side of the join."""
    raw = RawTables(spark, data_dir)
    table = LiveFacts(spark, f"{resolve_output_folder(spark, out_dir)}/live_facts")
    return table.catch_up(
        _read_redemption_stream(raw), raw.stream(schemas.MEMBER_TRANSACTIONS)
    )


def stream_monthly_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly spend and distinct receipt counts per funding source as redemptions arrive."""
    raw = RawTables(spark, data_dir)
    table_dir = f"{resolve_output_folder(spark, out_dir)}/live_monthly_spend"
    return LiveMonthlySpend(
        spark, table_dir, raw.required(schemas.MEMBER_TRANSACTIONS)
    ).catch_up(_read_redemption_stream(raw))


def stream_member_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each shop's member and non-member sales as reports and late adjustments arrive."""
    table = LiveMemberSplit(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/live_member_split",
        facts_in(spark, data_dir),
    )
    return table.catch_up(RawTables(spark, data_dir).stream(schemas.GTO_SALES))


def stream_workbook_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and ingest each new workbook exactly once, and return the ingestion log."""
    raw = RawTables(spark, data_dir)
    watch_dir = None if raw.present(schemas.WORKBOOK_FILES) else raw.folder
    file_stream = (
        read_folder_stream(spark, watch_dir)
        if watch_dir
        else raw.stream(schemas.WORKBOOK_FILES)
    )
    return (
        InboxIngestionLog(
            spark, f"{resolve_output_folder(spark, out_dir)}/inbox", watch_dir
        )
        .catch_up(file_stream)
        .drop("reason")
    )
