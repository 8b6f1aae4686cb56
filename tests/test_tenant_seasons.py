"""Test the seasonal sections of the tenant report against hand-calculated values over five years.

The data is synthetic. Sales are a linear trend plus a seasonal component that sums to zero over a year. There are
five redemptions per month, plus 48 extra in the third January.
"""

from datetime import date

import pytest

from tillwise.plans.tenant_reports import build_tenant_report

MONTHS = [date(2021 + number // 12, number % 12 + 1, 1) for number in range(60)]
SEASONAL_EFFECTS = [-50, -40, -30, -20, -10, 0, 0, 10, 20, 30, 40, 50]
PEAK_MONTH = date(2023, 1, 1)


@pytest.fixture(scope="module")
def sections(spark) -> dict:
    facts = [
        (day, f"{day}-{n}", 10.0, 1.0)
        for day in MONTHS
        for n in range(53 if day == PEAK_MONTH else 5)
    ]
    rents = [
        (day, 1000.0 + 10 * index + SEASONAL_EFFECTS[index % 12], 100.0)
        for index, day in enumerate(MONTHS)
    ]
    return build_tenant_report(
        spark.createDataFrame(
            facts,
            "month_start date, receipt_no string, amount double, points_earned double",
        ),
        spark.createDataFrame(
            rents, "month_start date, gto_amount double, gto_rent double"
        ),
        leases=None,
    ).sections


def test_decomposition_recovers_trend_and_seasonality(sections):
    rows = sections["decomposition"]().collect()
    components = {
        (row.series, row.month_start): (row.trend, row.seasonal, row.residual)
        for row in rows
    }
    assert len(rows) == len(components) == 120
    for index, day in enumerate(MONTHS):
        assert components["gto", day] == pytest.approx(
            (1000 + 10 * index, SEASONAL_EFFECTS[index % 12], 0)
        )
    # The 48 extra redemptions add 48 / 12 to the trend; a fifth of the remaining 44 is January's seasonal component.
    assert components["activity", PEAK_MONTH] == pytest.approx((9, 8.8, 35.2))


def test_only_peak_month_is_flagged_as_anomaly(sections):
    anomalies = (
        sections["anomalies"]()
        .select("series", "month_start", "basis", "actual", "residual")
        .collect()
    )
    assert [tuple(row) for row in anomalies] == [
        ("activity", PEAK_MONTH, "decomposition", 53, pytest.approx(35.2))
    ]
