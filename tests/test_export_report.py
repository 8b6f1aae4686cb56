"""Check the tenant report, built only from synthetic yearly workbooks, against hand-calculated values.

Over the first seven months of 2024, month m has:

- m mall vouchers at Alpha Cafe, each on its own receipt of 10 with 5 points, and shop sales of 1000 * m;
- one brand voucher at `Bookworm`, which the outlet list maps to Beta Books, on a receipt of 20 * m^2 with 10 points,
  and shop sales of 500.

January also has a voucher at an unknown outlet, and one at Alpha Cafe without a receipt.
"""

import logging
from datetime import date, datetime

import numpy as np
import pytest

from tests.brute_force import ols, pearson
from tests.support import assert_rows_equal, month, build_workbook, write_files
from tillwise.plans.runs import ExportRun
from tillwise.queries import exports
from tillwise.sources.storage import is_complete, read_table

MONTHS = range(1, 8)
RENT_HEADER_ROW = {"gto_monthly_rent": 2}
CAMPAIGN_COLUMNS = {
    "SrNo.": "sr_no",
    "Code": "voucher_code",
    "Store": "outlet_name",
    "Date": "redeem_date",
    "No": "receipt_no",
}
SCHEMAS = {
    "mall_campaign": CAMPAIGN_COLUMNS,
    "brand_rewards": CAMPAIGN_COLUMNS,
    "mall_member": {"No": "receipt_no", "Spent": "amount", "Points": "points_earned"},
    "gto_monthly_rent": {
        "Shop": "shop_name",
        "Month": "gto_reporting_month",
        "GTO": "gto_amount",
        "Rent": "gto_rent",
    },
    "gto_tenant_turnover": {
        "Shop": "shop_name",
        "Trade": "trade_type",
        "Status": "lease_status",
    },
}


def day(number: int) -> date:
    return month(number - 1, date(2024, 1, 1))


def build_workbooks() -> dict[str, bytes]:
    def build_export(dataset, rows, n_title_rows=0):
        return build_workbook(
            Sheet1=[*[["A title"]] * n_title_rows, list(SCHEMAS[dataset]), *rows]
        )

    mall_redemptions = [
        [1, "M", " ALPHA Cafe", f"{day(m)}", f"a{m}-{n}"]
        for m in MONTHS
        for n in range(m)
    ]
    mall_redemptions += [
        [2, "M", "Zzz", f"{day(1)}", "z"],
        [3, None, "Alpha Cafe", f"{day(1)}"],
    ]
    transactions = [[f"a{m}-{n}", 10, 5] for m in MONTHS for n in range(m)] + [
        [f"b{m}", 20 * m * m, 10] for m in MONTHS
    ]
    rents = [["Alpha Cafe", f"{day(m)}", 1000 * m, 100 * m] for m in MONTHS]
    rents += [["Beta Books", f"{day(m)}", 500, 50] for m in MONTHS]
    leases = [
        ["Alpha Cafe", "Food", "Active"],
        ["Beta Books", "Books", "Expired"],
        ["Alpha Cafe", "Food", "Expired"],
    ]
    brand_redemptions = [[m, "B", "Bookworm", f"{day(m)}", f"b{m}"] for m in MONTHS]
    outlets = [
        ["Shop Name", "Brand", "Customer Group"],
        ["Beta Book", "Bookworm", "Readers"],
    ]
    schema_sheets = {
        name: [("original_column", "canonical_column"), *mapping.items()]
        for name, mapping in SCHEMAS.items()
    }
    return {
        "Mall_Campaign_2024.xlsx": build_export("mall_campaign", mall_redemptions),
        "Brand_Rewards_2024.xlsx": build_export("brand_rewards", brand_redemptions),
        "Mall_Member_2024.xlsx": build_export(
            "mall_member", [*transactions, [None, 999, 9]]
        ),
        "GTO_Rent_2024.xlsx": build_export("gto_monthly_rent", rents, n_title_rows=2),
        "GTO_Turnover_2024.xlsx": build_export(
            "gto_tenant_turnover", leases, n_title_rows=7
        ),
        "Outlet Codes.xlsx": build_workbook(Sheet1=outlets),
        "schema_maps.xlsx": build_workbook(
            **schema_sheets, gto_monthly_sales=[["from", "to"]]
        ),
    }


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    write_files(folder / "raw", build_workbooks())
    metrics = exports.export_tenant_report(
        spark, f"{folder}/raw", folder, header_rows=RENT_HEADER_ROW
    ).collect()
    return folder, {row[:3]: row.value for row in metrics}


def read_report_section(spark, published, name, *columns):
    return read_table(spark, f"{published[0]}/combined/insights/{name}").select(
        *columns or "*"
    )


def test_returned_metrics_match_expected_values(published):
    def get_metrics(section, key, *measures):
        return [published[1][section, key, measure] for measure in measures]

    roi_measures = (
        "points_issued",
        "txn_revenue",
        "redemptions",
        "campaign_cost",
        "gto_revenue",
        "roi_ratio",
    )
    assert get_metrics("tenant_insights_report", "2024-01-01", *roi_measures) == [
        15,
        30,
        2,
        30,
        1500,
        50,
    ]
    assert get_metrics("tenant_insights_report", "2024-03-01", *roi_measures) == [
        25,
        210,
        4,
        210,
        3500,
        16.67,
    ]
    assert get_metrics("shop_roi", "alpha cafe", *roi_measures, "position") == [
        140,
        280,
        28,
        28,
        28000,
        1000,
        1,
    ]
    assert get_metrics("shop_roi", "beta books", *roi_measures, "position") == [
        70,
        2800,
        7,
        14,
        3500,
        250,
        2,
    ]
    summary_measures = "median_roi_ratio", "total_gto_revenue", "total_campaign_cost"
    assert get_metrics("roi_summary", "", *summary_measures) == [12.5, 31500, 3080]
    funding_measures = (
        "redemptions",
        "avg_points",
        "avg_spend",
        "total_gto_revenue",
        "roi_ratio",
    )
    assert get_metrics("funding_summary", "mall", *funding_measures) == [
        28,
        5,
        10,
        28000,
        1000,
    ]
    assert get_metrics("funding_summary", "brand", *funding_measures) == [
        7,
        10,
        400,
        3500,
        250,
    ]
    assert get_metrics("gto_mom", "2024-01-01", "total_gto_rent", "gto_mom_pct") == [
        150,
        None,
    ]
    assert get_metrics("gto_mom", "2024-03-01", "total_gto_amount", "gto_mom_pct") == [
        3500,
        40,
    ]
    assert get_metrics(
        "tenant_turnover", "Food", "total_tenants", "exited_count", "position"
    ) == [1, 1, 2]
    assert get_metrics("stayed_vs_exited", "stayed", "n_shops", "avg_gto_amount") == [
        1,
        4000,
    ]
    assert get_metrics("stayed_vs_exited", "exited", "n_shops", "avg_gto_rent") == [
        1,
        50,
    ]


def test_remaining_report_sections_match_expected_values(spark, published):
    def assert_section(name, expected, *columns):
        assert_rows_equal(
            read_report_section(spark, published, name, *columns), expected, 5.1e-3
        )

    m = np.array(MONTHS)
    sales = 1000.0 * m + 500
    receipts = m + 1
    points = 5.0 * m + 10
    spend = 10.0 * m + 20 * m * m
    month_starts = list(map(day, MONTHS))
    assert_section("fact_counts", [(36, 1)])
    expected_funding = [("mall", day(n), n, 10.0 * n, 5.0 * n) for n in MONTHS]
    expected_funding += [("brand", day(n), 1, 20.0 * n * n, 10.0) for n in MONTHS]
    assert_section("funding_monthly", expected_funding)
    activity_columns = "month_start", "redemptions", "points_issued", "txn_amount"
    assert_section(
        "activity_changes",
        zip(month_starts, receipts, points, spend),
        *activity_columns,
    )
    assert_section(
        "loyalty_correlation",
        [("points_issued", 7, 1.0, 0.0), ("txn_amount", 7, *pearson(spend, sales))],
    )
    assert_section("loyalty_regression", zip(ols([points, spend], sales).coef), "coef")
    lags = [
        row[:3] for row in read_report_section(spark, published, "lead_lag").collect()
    ]
    assert_rows_equal(lags, [(lag, 7 - lag, 1.0) for lag in range(4)])
    assert_section("trends", [("gto", 1000.0), ("activity", 1.0)], "series", "slope")
    expected_averages = [
        (name, month_starts[n], float(values[max(n - 2, 0) : n + 1].mean()))
        for name, values in (("gto", sales), ("activity", receipts))
        for n in range(7)
    ]
    assert_section("moving_averages", expected_averages, "series", "month_start", "ma3")
    expected_forecast = [
        row
        for n in (8, 9, 10)
        for row in (("gto", day(n), 1000.0 * n + 500), ("activity", day(n), n + 1.0))
    ]
    assert_section("forecast", expected_forecast, "series", "month_start", "forecast")
    assert_section(
        "top_shops_by_points",
        [(1, "alpha cafe", 140.0, 280.0, 28), (2, "beta books", 70.0, 2800.0, 7)],
    )
    assert_section(
        "top_shops_by_return",
        [("alpha cafe", 1), ("beta books", 2)],
        "shop_name",
        "position",
    )
    expected_sales = [
        row
        for n in MONTHS
        for row in (("alpha cafe", day(n), 1000.0 * n), ("beta books", day(n), 500.0))
    ]
    assert_section(
        "outlet_month_sales", expected_sales, "outlet_name", "month_start", "gto_amount"
    )

    # A seven-month linear series has no seasonality or anomalies, and empty sections are not written.
    written_sections = {
        path.name for path in published[0].glob("combined/_runs/*/insights/*")
    }
    assert "forecast" in written_sections and written_sections.isdisjoint(
        {"decomposition", "anomalies"}
    )
    coefficients_df = read_table(
        spark, f"{published[0]}/combined/rent_model/coefficients"
    ).filter("kind = 'campaign'")
    assert_rows_equal(
        coefficients_df.select("feature", "coef"), [("camp_M", 0.0), ("camp_B", 0.0)]
    )


def test_rerun_without_leases_drops_stale_tenant_turnover(spark, published):
    folder = published[0]
    run = ExportRun(
        spark, *(f"{folder}/{name}" for name in ("raw", "cleaned", "combined", "raw"))
    )
    turnover_path = f"{folder}/combined/insights/tenant_turnover"
    assert is_complete(spark, turnover_path)
    run.store_tenants(read_table(spark, f"{folder}/cleaned/rents"), None)
    assert "tenant_turnover" not in run.insights() and not is_complete(
        spark, turnover_path
    )


def test_loads_outlet_codes_from_folder_and_reports_rejected_files(spark, tmp_path):
    header = ["Lease No.", " Brand ", "Brand"]
    rows = [
        ["Outlets"],
        header,
        [12.0, " Bookworm ", "x"],
        [],
        [datetime(2024, 1, 1)],
        [1.5, " "],
    ]
    files = {
        "Outlet Mapping.xlsx": build_workbook(Notes=[["Brand"], ["no"]], Sheet1=rows),
        "outlet_codes_cut.xlsx": b"made up, as if cut short",
        "outlet_codes_elsewhere.xlsx": build_workbook(Data=rows),
        "outlet_codes_headless.xlsx": build_workbook(Sheet1=[["brand"], ["x"]]),
        "brands.xlsx": build_workbook(Sheet1=rows),
    }
    write_files(tmp_path / "raw", files)
    actual_df = exports.load_outlet_codes(spark, f"{tmp_path}/raw", tmp_path)
    actual_df = actual_df.drop("file_path", "shop_name", "customer_group")
    assert_rows_equal(
        actual_df,
        [
            ("inbox", 2, " Bookworm ", "12", None, "bookworm"),
            ("inbox", 5, " ", "1.5", None, None),
        ],
    )
    reasons_df = spark.read.parquet(f"{tmp_path}/outlet_code_report").selectExpr(
        "split(reason, ':')[0]"
    )
    assert_rows_equal(
        reasons_df, zip([None, "unreadable", "no sheet named Sheet1", "no header row"])
    )


def test_day_first_date_outside_sample_is_unparseable_unless_all_rows_are_sampled(
    spark, tmp_path
):
    dates = ["1/2/2024"] * 10 + ["25/2/2024"]
    workbook = build_workbook(
        Sheet1=[["SrNo.", "Date"], *([1, text] for text in dates)]
    )
    write_files(
        tmp_path / "raw",
        {
            "Mall_Campaign.xlsx": workbook,
            "schema_maps.xlsx": build_workbooks()["schema_maps.xlsx"],
        },
    )
    exports.load_yearly_exports(spark, f"{tmp_path}/raw", tmp_path)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/export_report").select("n_unreadable_dates"),
        [(1,), (0,)],
    )
    parsed_df = exports.infer_export_dates(
        spark, f"{tmp_path}/raw", date_witnesses=None
    ).select("parsed_date")
    assert_rows_equal(parsed_df, zip([date(2024, 2, 1)] * 10 + [date(2024, 2, 25)]))
