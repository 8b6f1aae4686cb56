"""Test the jobs that ingest a directory of workbooks against hand-calculated values. All workbooks are synthetic."""

from datetime import datetime

import pytest

from tests.support import assert_rows_equal, build_workbook, write_files, write_rows
from tests.test_export_report import RENT_HEADER_ROW
from tests.test_export_report import build_workbooks as yearly_exports
from tillwise.plans.runs import CorrectedExportRun
from tillwise.plans.shop_mapping import MappingStore
from tillwise.queries import exports, workbooks
from tillwise.sources import schemas
from tillwise.sources.inbox import read_folder
from tillwise.sources.listing import FileTree
from tillwise.sources.storage import read_table


def test_distributed_listing_and_read_match_spark_file_source(
    spark, tmp_path, monkeypatch
):
    files = {
        "a.xlsx": b"1",
        "a.txt": b"2",
        "site 1/é+%20/empty.xlsx": b"",
        "site 1/x.xlsx/deep/b.xlsx": b"345",
    }
    write_files(tmp_path, files | {"_superseded/c.xlsx": b"6", "site 1/.d.xlsx": b"7"})
    (tmp_path / "nothing").mkdir()
    expected = [
        (f"file:{tmp_path}/{name}", len(data), data)
        for name, data in files.items()
        if name != "a.txt"
    ]
    files_df = read_folder(spark, str(tmp_path), "*.xlsx")
    assert_rows_equal(files_df, expected)
    assert not any(str(tmp_path) in file for file in files_df.inputFiles())
    assert (
        "Python"
        not in files_df.drop("content")._jdf.queryExecution().executedPlan().toString()
    )

    monkeypatch.setattr(FileTree, "open", lambda *_: None)
    assert_rows_equal(read_folder(spark, str(tmp_path), "*.xlsx"), expected)


def test_loads_outlet_names_from_combined_workbooks(spark, tmp_path):
    names = [
        " Alpha Cafe",
        "ALPHA cafe\xa0",
        12.0,
        1.5,
        datetime(2024, 1, 1),
        " ",
        None,
    ]
    transaction_rows = [
        ["outlet name", " Outlet Name ", "Outlet Name"],
        *(["no", name, "no"] for name in names),
    ]
    files = {
        "1/Combined Mall-Trans, combined_mall_campaign.xlsx": build_workbook(
            First=transaction_rows, Sheet1=[["Outlet Name"], ["no"]]
        ),
        "2/combined_brand_campaign.xlsx": build_workbook(
            Data=[["REDEEM OUTLET NAME", "Outlet Name"], ["alpha cafe", "no"]]
        ),
        "3/combined_mall_campaign.xlsx": build_workbook(
            Data=[[], ["Redeem Outlet Name"], ["no"]]
        ),
        "4/combined_mall_campaign.xlsx": build_workbook(Data=[["Redeem Outlet Name"]]),
        "5/combined_mall_trans.xlsx": b"made up, as if cut short",
        "combined_mall_trans/other.xlsx": build_workbook(Data=transaction_rows),
        "~$combined_mall_trans.xlsx": build_workbook(Data=transaction_rows),
    }
    write_rows(
        tmp_path,
        schemas.WORKBOOK_FILES,
        [{"file_path": path, "content": data} for path, data in files.items()],
    )
    outlets_df = exports.load_combined_outlets(spark, tmp_path, tmp_path / "out")
    assert_rows_equal(outlets_df, [("alpha cafe", 3, 2), ("12", 1, 1), ("1.5", 1, 1)])
    report_df = read_table(spark, f"{tmp_path}/out/combined_outlet_report").selectExpr(
        "n_names", "split(reason, ':')[0]"
    )
    assert_rows_equal(
        report_df,
        [
            (3, None),
            (1, None),
            (0, "no column Redeem Outlet Name"),
            (0, "no names"),
            (0, "unreadable"),
        ],
    )
    write_rows(tmp_path, schemas.WORKBOOK_FILES, [])
    assert exports.load_combined_outlets(spark, tmp_path).isEmpty()


def test_manual_match_updates_report_and_persists_after_edit_is_removed(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    transactions_workbook = build_workbook(Sheet1=[["Outlet Name"], ["Alpha Cafe"]])
    write_files(
        raw_dir, yearly_exports() | {"combined_Mall_Trans.xlsx": transactions_workbook}
    )
    write_rows(
        raw_dir,
        schemas.MAPPING_EDITS,
        [(1, "zzz", "Alpha Cafe", False), (2, " ZZZ", "Beta Books", False)],
    )
    expected = [
        (
            "alpha cafe",
            "combined_exact",
            None,
            None,
            "alpha cafe",
            "alpha cafe",
            False,
            29,
            280.0,
            28,
            28000.0,
        ),
        (
            "bookworm",
            "code_match",
            "Readers",
            None,
            "beta books",
            "beta books",
            False,
            7,
            2800.0,
            8,
            3500.0,
        ),
        ("zzz", "unmatched", None, None, None, "beta books", True, 1, 0.0, 8, 3500.0),
    ]
    assert_rows_equal(
        exports.correct_export_matches(
            spark, str(raw_dir), tmp_path, header_rows=RENT_HEADER_ROW
        ),
        expected,
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/combined/insights/fact_counts"), [(37, 0)]
    )
    assert read_table(spark, f"{tmp_path}/mapping/unmatched_names").isEmpty()

    write_files(
        tmp_path / "bare",
        {name: data for name, data in yearly_exports().items() if "Outlet" not in name},
    )
    folders = (
        f"{tmp_path}/{name}"
        for name in ("bare", "cleaned", "combined", "bare", "mapping")
    )
    CorrectedExportRun(spark, *folders, header_rows=RENT_HEADER_ROW).publish(["load"])
    mapping_df = (
        MappingStore(spark, f"{tmp_path}/mapping")
        .current()
        .select("campaign_name", "gto_name", "method")
    )
    assert_rows_equal(mapping_df, [(row[0], row[5], "confirmed") for row in expected])


def test_campaign_report_uses_only_workbook_data(spark, tmp_path):
    """For each month m from 1 to 8, campaign A has one receipt for 10 * m and campaign B has one for 200 + 10 * m."""
    header = [
        "Voucher Type Code",
        "Voucher Value",
        "Redeem Outlet Name",
        "Redeem Date",
        "Receipt No",
    ]
    months = range(1, 9)

    def build_redemptions_workbook(code):
        return build_workbook(
            Sheet1=[
                header,
                *(
                    [code, 5, "Cafe", datetime(2024, m, 9), f"{code}{m}"]
                    for m in months
                ),
            ]
        )

    transactions = [
        [f"{code}{m}", base_amount + 10 * m]
        for code, base_amount in (("A", 0), ("B", 200))
        for m in months
    ]
    sales = [
        ["Shop Name", "GTO Reporting Month", "GTO Amount ($)"],
        *(["cafe", f"{m}/1/2024", 1000] for m in months),
    ]
    files = {
        "one/combined_mall_campaign.xlsx": build_redemptions_workbook("A"),
        "two/combined_brand_campaign.xlsx": build_redemptions_workbook("B"),
        "two/combined_mall_trans.xlsx": build_workbook(
            Sheet1=[["ReceiptNo", "Amount Spent"], *transactions]
        ),
        "two/GTO 08.xlsx": build_workbook(Sheet1=[["A title"]] * 7 + sales),
        "three/combined_mall_trans.xlsx": b"made up, as if cut short",
    }
    write_files(tmp_path / "raw", files)
    write_rows(
        tmp_path / "raw",
        schemas.MALL_REDEMPTIONS,
        [{"voucher_code": "in no workbook", "receipt_no": "A1"}],
    )
    rows = workbooks.workbook_campaign_report(
        spark, f"{tmp_path}/raw", tmp_path
    ).collect()
    metrics = {row[:3]: row.value for row in rows}
    expected = {
        ("member_sales_split", "2024-03-01", "non_member_sales"): 740,
        ("time_series_report", "2024-02-01", "slope"): 20,
        ("time_series_report", "2024-01-01", "mom_pct_change"): None,
        ("month_effects", "1", "is_base"): 1,
        ("amount_by_source", "2024-08-01", "brand_amount"): 280,
        ("campaign_regression", "camp_B", "coef"): 100,
        ("overall_summary", "", "n_receipts"): 16,
        ("campaign_test_report", "A", "position"): 2,
        ("campaign_normality", "A", "normal"): 1,
        ("campaign_roi", "B", "roi"): 49,
    }
    assert {key: metrics[key] for key in expected} == pytest.approx(expected) and len(
        metrics
    ) == len(rows)
    assert {
        name for name, _, measure in metrics if measure in ("position", "month_no")
    } == {"campaign_test_report"}
    assert (
        read_table(spark, f"{tmp_path}/cleaned/workbook_ledger")
        .filter("status = 'unreadable'")
        .count()
        == 1
    )
