"""Maintained tables end up equal to their batch results, whatever the batches and wherever a run stops."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows_equal, link_tables, read_rows, stated, write_rows
from tillwise.queries import live
from tillwise.sources.formats import write_csv
from tillwise.sources.schemas import (
    BRAND_REDEMPTIONS,
    GTO_SALES,
    MALL_REDEMPTIONS,
    MEMBER_TRANSACTIONS,
)
from tillwise.sources.storage import PartLog, UpsertTable
from tillwise.streaming.facts import LiveFacts, LiveMonthlySpend
from tillwise.streaming.member_split import LiveMemberSplit

TABLES = (MALL_REDEMPTIONS, BRAND_REDEMPTIONS, MEMBER_TRANSACTIONS, GTO_SALES)


@pytest.mark.parametrize(
    ("query", "maintained", "streamed"),
    [
        (live.stream_campaign_fact, LiveFacts, TABLES[:3]),
        (live.stream_monthly_spend, LiveMonthlySpend, TABLES[:2]),
        (live.stream_member_split, LiveMemberSplit, TABLES[3:]),
    ],
)
def test_late_batches_and_a_replay(
    spark, odd_dir, tmp_path, monkeypatch, query, maintained, streamed
):
    raw = link_tables(
        odd_dir, tmp_path / "raw", *(table for table in TABLES if table not in streamed)
    )

    def deliver(third):
        for table in streamed:
            write_rows(
                Path(raw),
                table,
                read_rows(odd_dir, table)[third::3],
                part=f"delivery-{third}",
            )
            os.utime(
                f"{raw}/{table.name}.parquet/delivery-{third}.parquet",
                (0, 10**9 - third * 10**8),
            )

    def stop_before_the_commit(self, batch, batch_id, apply=maintained.apply_batch):
        apply(self, batch, batch_id)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(UpsertTable, "SNAPSHOT_EVERY", 2)
    monkeypatch.setattr(PartLog, "MERGED_AT_ONCE", 2)
    deliver(0)
    query(spark, raw, tmp_path / "out")
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(maintained, "apply_batch", stop_before_the_commit)
        query(spark, raw, tmp_path / "out")
    deliver(2)
    assert_rows_equal(
        query(spark, raw, tmp_path / "out"), stated(odd_dir, query.__name__)
    )


def test_the_member_split_follows_facts_that_are_reloaded(spark, odd_dir, tmp_path):
    raw = link_tables(
        odd_dir, tmp_path / "raw", MALL_REDEMPTIONS, MEMBER_TRANSACTIONS, GTO_SALES
    )
    before = live.stream_member_split(spark, raw, tmp_path / "out").collect()
    link_tables(odd_dir, tmp_path / "raw", BRAND_REDEMPTIONS)
    after = live.stream_member_split(spark, raw, tmp_path / "out").collect()
    assert_rows_equal(after, stated(odd_dir, "stream_member_split"))
    assert sorted(before) != sorted(after)


@pytest.mark.parametrize(
    ("query", "table", "column"),
    [
        (live.stream_campaign_fact, MEMBER_TRANSACTIONS, "receipt_no"),
        (live.stream_campaign_fact, MEMBER_TRANSACTIONS, "amount"),
        (live.stream_monthly_spend, BRAND_REDEMPTIONS, "redeem_date"),
        (live.stream_member_split, GTO_SALES, "gto_amount"),
    ],
)
def test_a_file_that_lacks_a_column_stops_the_stream_and_is_not_lost(
    spark, odd_dir, tmp_path, query, table, column
):
    raw = Path(link_tables(odd_dir, tmp_path / "raw", *set(TABLES) - {table}))
    rows = read_rows(odd_dir, table)
    write_rows(raw, table, rows[::2], part="first")
    write_rows(raw, table, rows[1::2], part="second")
    second = raw / f"{table.name}.parquet/second.parquet"
    pq.write_table(pq.read_table(second).drop_columns(column), second)
    with pytest.raises(
        StreamingQueryException, match=f"{table.name} lacks required columns: {column}"
    ):
        query(spark, raw, tmp_path / "out")
    write_rows(raw, table, rows[1::2], part="second")
    assert_rows_equal(
        query(spark, raw, tmp_path / "out"), stated(odd_dir, query.__name__)
    )


def test_a_compacted_log_keeps_every_row_once_through_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(PartLog, "MERGED_AT_ONCE", 2)
    log = PartLog(spark, str(tmp_path), "id bigint")
    for batch_id in sorted([*range(7)] * 2):
        log.compact(batch_id)
        log.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        assert_rows_equal(log.read_except(batch_id), zip(range(batch_id)))
    assert (
        log.parts() == ["0..3", "4..5", "6"] and len(list(tmp_path.glob("part=*"))) == 3
    )


def test_upserts_are_read_from_the_last_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "SNAPSHOT_EVERY", 2)
    table = UpsertTable(spark, str(tmp_path), "key string, value int", ("key",))
    for batch_id, key in [(0, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "b")]:
        table.upsert(spark.sql(f"SELECT '{key}' AS key, {batch_id} AS value"), batch_id)
    assert_rows_equal(table.read(), [("a", 0), ("b", 3), ("c", 2)])
    assert_rows_equal(table.read(before=2), [("a", 0), ("b", 1)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "part=2",
        "part=3",
    }
