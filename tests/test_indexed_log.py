"""Tests that a batch of any size scans only the history files that can contain its keys."""

import re

import pytest

from tests.support import assert_rows_equal, settings
from tillwise.operators import skew
from tillwise.plans.deliveries import DeliveryLog
from tillwise.session import stage
from tillwise.sources import indexed_log
from tillwise.sources.indexed_log import IndexedLog


def create_receipts_df(spark, side: str, start: int, end: int, files: int = 1):
    month_expr = (
        "add_months(DATE '2024-01-01', int(id DIV 1000))"
        if side == "redemption"
        else "date(NULL)"
    )
    ids_df = spark.range(start, end, numPartitions=files)
    return ids_df.selectExpr(
        "string(id) AS receipt_no", f"'{side}' AS side", f"{month_expr} AS month_start"
    )


def get_scanned_parts(df) -> list[str]:
    return sorted(re.findall(r"part=([\w.]+)", " ".join(df.inputFiles())))


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> IndexedLog:
    """Return a log with two partitions of four files each, and 1,000 receipts per file."""
    log_dir = f"{tmp_path_factory.mktemp('log')}/it's 100% odd"
    log = IndexedLog(
        spark, log_dir, "receipt_no string, side string", {"receipt": "receipt_no"}
    )
    for part in range(2):
        log.append(
            part,
            create_receipts_df(
                spark, "payment", 4000 * part, 4000 * (part + 1), files=4
            ),
        )
    return log


@pytest.mark.parametrize("is_large", [False, True])
def test_lookup_scans_only_files_with_matching_keys(
    spark, history, monkeypatch, is_large
):
    staged_dfs = []
    monkeypatch.setattr(
        indexed_log, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    monkeypatch.setattr(indexed_log, "KEYS_PER_BUCKET", 1500)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 100 if is_large else 10_000)
    unknown_keys_df = create_receipts_df(spark, "payment", 10_000, 12_000).select(
        "receipt_no"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = history.matching(
            "receipt",
            unknown_keys_df.union(spark.sql("VALUES '17', '17', '18', '6500'")),
        )
        plan = staged_dfs[-1]._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(matches_df.select("receipt_no"), [("17",), ("18",), ("6500",)])
    assert (
        get_scanned_parts(matches_df) == ["0", "1"]
        and len(history.read().inputFiles()) == 8
    )
    bucketed_joins = re.findall(
        r"ShuffledHashJoin.*\n.*Filter.*\n.*FileScan.*Bucketed: true", plan
    )
    assert len(bucketed_joins) == 2 * is_large and not spark.catalog.listTables()


def test_deliveries_and_month_queries_scan_only_files_with_matching_receipts(
    spark, tmp_path
):
    log = DeliveryLog(spark, str(tmp_path))
    log.receive("paid", create_receipts_df(spark, "payment", 0, 3000, files=3))
    (tmp_path / "part=paid/_index/1-stopped").mkdir(parents=True)
    assert (
        log.receive(
            "redeemed", create_receipts_df(spark, "redemption", 0, 2000, files=2)
        ).count()
        == 2000
    )
    late_df = log.receive("late", create_receipts_df(spark, "redemption", 1500, 1510))
    assert late_df.count() == 10 and get_scanned_parts(late_df) == ["late", "paid"]
    february_df = log.facts_in(["2024-02"])
    assert february_df.count() == 1010 and get_scanned_parts(february_df) == ["paid"]
    assert len(list(tmp_path.glob("part=*/_index/*/_SUCCESS"))) == 3
