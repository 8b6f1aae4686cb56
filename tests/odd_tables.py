"""Synthetic edge-case test data for a small retail chain, far dirtier than real data."""

import math
import random
from datetime import datetime
from pathlib import Path

from tests.support import RawCell, month, build_workbook, write_rows
from tillwise.sources import schemas

NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
SHOPS = [
    "Quorvale Market",
    "Alpha Cafe",
    "Beta Books",
    "Gamma Gym",
    "Sigma Shoes",
    "茶屋 🌸",
    "Shop A",
    "Shop B",
]
OUTLETS = [
    *SHOPS[:6],
    " ALPHA CAFE\xa0",
    "gamma gymm",
    "SS Outlet",
    "Shop X",
    "Beta Books and Stationery",
    "Beta Books - Level Two",
    "The First",
    "zzz",
    'Say "hi",\r\nback\\slash',
    "\t",
    None,
]
VOUCHER_CODES = [
    "MEMBERPERK-10_min40",
    "JOINT-15_MIN300",
    " JOINT-15_MIN300",
    "other",
    "X2024-7.5_min400",
    "EYR-150000",
    '礼,"2024-"\n',
    "",
    None,
]
INVALID_DATES = [
    "31/02/2024",
    "2024-1-5",
    "1/1/24",
    "0000-01-01",
    "5/1/2024 24:00",
    "2024-01-05T10:00",
    "soon",
    "",
    None,
]


def _generate_pos_tables(rng: random.Random) -> tuple[list, list, list]:
    transactions = [(None,) * 10, (None,) * 6 + (math.nan,)]
    redemptions = ([(None,) * 7], [])
    for i in range(900):
        day = month(rng.randrange(30, 60)).replace(day=rng.randint(1, 28))
        timestamp = datetime(day.year, day.month, day.day, 0, 30)
        receipt = rng.choice([f"00{i}"] * 20 + [None, "", " ", f"00{i - 1}", f"r{i}"])
        outlet = rng.choice(OUTLETS + SHOPS[:1] * 8)
        amount = rng.choice(
            [round(rng.lognormvariate(4, 1), 2)] * 30
            + [*NULL_AND_NON_FINITE, 0.0, -20.0, 50.0, 50.0]
        )
        points = rng.choice([float(rng.randrange(300))] * 20 + NULL_AND_NON_FINITE)
        txn_type = rng.choice(["Purchase", "Purchase", " Refund", "", None])
        transaction = (
            i,
            receipt,
            rng.choice([timestamp] * 9 + [None]),
            "OT1",
            outlet,
            txn_type,
            amount,
            points,
        )
        transactions += [transaction] * rng.choice([1] * 9 + [0, 2])

        date_format = rng.choice(
            ["%d/%m/%Y", "%Y-%m-%d", "%d/%m/%Y %H:%M", " %Y-%m-%d %H:%M:%S\n"]
        )
        redemption = (
            rng.choice([i, i % 7, None]),
            rng.choice(
                VOUCHER_CODES
                + VOUCHER_CODES[:2] * 2
                + [f"SMALL-{rng.randrange(70)}"] * 8
            ),
            rng.choice(
                [
                    "10",
                    " 10.0 ",
                    "7",
                    "7.0",
                    "25",
                    "-5",
                    "0",
                    "$10",
                    "1e3",
                    "10.",
                    "",
                    None,
                ]
            ),
            rng.choice(["OT1", "", None]),
            outlet,
            rng.choice(
                [timestamp.strftime(date_format)] * 15 + [rng.choice(INVALID_DATES)]
            ),
            rng.choice([receipt] * 9 + [f"\u3000{receipt}\t", f"R{i}", "-"]),
        )
        rng.choice(redemptions).extend([redemption] * rng.choice([1] * 9 + [3]))
    # This timestamp falls in a daylight saving gap in the test time zone.
    redemptions[0].append(
        (1, "other", "5", "OT1", "zzz", "2024-09-08 00:30", "skipped hour")
    )
    transactions.append((1, "skipped hour", None, "OT1", "zzz", "Purchase", 12.5, 1.0))
    return transactions, *redemptions


def generate_shop_histories(rng: random.Random) -> dict[str, dict[int, float]]:
    """Generate each shop's sales by month index, covering every series length and shape at which a method changes."""

    def generate_sales(months) -> dict[int, float]:
        return {
            t: round(
                (1000 + 9 * t) * (1 + 0.2 * math.sin(t * math.pi / 6))
                + rng.gauss(0, 40),
                2,
            )
            for t in months
        }

    histories = {
        f"length {n}": generate_sales(range(60 - n, 60))
        for n in (1, 2, 5, 6, 7, 11, 12, 13, 14, 23, 24, 25, 48)
    }
    return histories | {
        **{shop: generate_sales(range(8, 60)) for shop in SHOPS},
        "gap": generate_sales(t for t in range(20, 60) if t % 12 not in (0, 5)),
        "januaries": generate_sales(range(-24, 60, 12)),
        "constant": dict.fromkeys(range(30, 60), 0.1),
        "closed": dict.fromkeys(range(30, 60), 0.0),
        "straight": {t: 500000.1 + 1234.7 * t for t in range(50, 60)},
        "noiseless": {t: 1000.0 + 10 * t + 100 * (t % 12 == 3) for t in range(12, 60)},
        "falling": {
            t: value - 40 * t for t, value in generate_sales(range(20, 60)).items()
        },
        "spike": generate_sales(range(10, 60)) | {40: 9000.0},
    }


def _generate_tenant_tables(rng: random.Random) -> tuple[list, list, list]:
    rents, sales, leases = [], [], []
    for shop, history in generate_shop_histories(rng).items():
        area = float(rng.randrange(200, 900))
        for t, value in history.items():
            raw_name = rng.choice([shop] * 5 + [f" {shop.upper()}\t"])
            traffic = rng.choice([rng.randrange(50, 500)] * 15 + [None])
            rent = rng.choice(
                [round(2 * area + 0.01 * value + rng.gauss(0, 50), 2)] * 25
                + NULL_AND_NON_FINITE
            )
            rents.append(
                (
                    raw_name,
                    month(t).replace(day=9),
                    value,
                    rent,
                    "Active",
                    area,
                    traffic,
                    rng.randrange(99),
                )
            )
            raw_month = month(t).strftime(
                rng.choice(["%Y-%m-%d", "%m/%d/%Y %H:%M", "%b-%Y "])
            )
            amount = rng.choice(
                [f"{value:.2f}"] * 12 + [" -3 ", "0", "1,200.50", "nil", None]
            )
            sales.append(
                (
                    raw_name,
                    rng.choice(
                        [raw_month] * 12
                        + [raw_month.upper(), "1900-01-01", "March-2024"]
                    ),
                    amount,
                )
            )
        for _ in range(rng.randint(0, 3)):
            trade_type = rng.choice(
                ["Food", "Food", " Food", "FOOD", "Books", "", None]
            )
            leases.append(
                (
                    shop,
                    "L1",
                    trade_type,
                    rng.choice(["Active", " EXPIRED", "Terminated", "Renewed", None]),
                )
            )
    rents += [
        (None, month(55), 5.0, 1.0),
        ("Alpha Cafe", None, 7.0, 2.0),
        ("Alpha Cafe", month(70), math.nan, None),
    ]
    rents += [row for row in rents if row[0] == "Beta Books"][:3]
    leases += [
        (None, None, "Kiosks", "Exited"),
        ("length 5", "L2", "Tiny", "Active"),
        ("Kappa Kids", "L3", "Kids", None),
    ]
    rents.sort(key=lambda row: str(row[1]))
    return rents, sales + sales[:20], leases[::-1]


def _build_export_rows() -> list[tuple]:
    standard_header = list(schemas.REDEMPTION_HEADERS.values())
    wide_header = [
        "SrNo.",
        "Campaign Code",
        " Outlet Name ",
        "Transact Date",
        "Outlet Name",
        "Receipt No",
        "Issue date",
    ]
    ambiguous_date_rows = [
        [str(n), "A", "5", "OT", "Shop X", "3/4/2024", "R"] for n in range(10)
    ]
    files = {
        "gto/rent/Mall_Campaign_2024.xlsx": [
            ["Title"],
            [],
            standard_header,
            ["1", " A ", " 5 ", None, "Gamma Gym", "13/04/2024 10:00", " 007"],
            ["x", None, "$5", None, " Kappa Kids", "3/4/2024"],
            [None, None],
            ["", "B", "1", None, "Kappa Kid", "4/13/2024", "R", "beyond the header"],
        ],
        "a/mall campaign 1999.xlsx": [
            standard_header,
            *ambiguous_date_rows,
            ["11", "A", "5", "OT", "", "25/4/2024", "R"],
        ],
        "a/Brand Rewards 2023 pulled 2026.xlsx": [
            [" SrNo."],
            wide_header,
            ["1", "C", "SS Outlet", "2024-02-30", "no"],
            ["2"],
        ],
        "a/Rewards_Extract.xlsx": [
            wide_header,
            ["1", "C", None, "1/2/2024", "no", "R1", "31/1/2024"],
        ],
        "a/brand_rewards.XLSX": [wide_header, ["1", "C", "zzz", "1/2/2024"]],
        "a/brand reward old.xlsx": [
            ["S/N", "Store", "Store", "Note"],
            ["1", None, "The First", "kept"],
        ],
        "a/mall_campaign_empty.xlsx": [[]],
        "a/combined_Mall_Campaign.xlsx": [wide_header, ["1", "C", "zzz", "1/2/2024"]],
        "a/Outlet Code list.xlsx": [["List"], ["x", " Brand "], ["a", "b"]],
        "a/outlet_codes_blank.xlsx": [["SrNo."], ["1"]],
        "a/GTO Sales 2024.xlsx": [["Title"]] * 7
        + [
            ["Shop Name", "Month", "Amount"],
            [" Alpha Cafe", "Mar-2024", "n/a"],
        ],
        "a/GTO current.xlsx": [["too short for its header"]],
    }
    return [
        (path, row_index, cells)
        for path, rows in files.items()
        for row_index, cells in enumerate(rows)
    ]


def _build_schema_mappings() -> list[tuple]:
    standard = [
        (header, column) for column, header in schemas.REDEMPTION_HEADERS.items()
    ]
    legacy = [
        ("Store", "outlet_code"),
        ("Store", "outlet_name"),
        ("Store", None),
        ("S/N", "sr_no"),
        (None, "lost"),
    ]
    campaigns = [
        (dataset, *entry)
        for dataset in ("mall_campaign", "brand_rewards")
        for entry in standard + legacy
    ]
    sales = [
        ("Shop Name", "shop_name"),
        ("Month", "gto_reporting_month"),
        ("Amount", "gto_amount"),
    ]
    return campaigns + [("gto_monthly_sales", *entry) for entry in sales]


def build_inbox_files() -> dict[str, bytes]:
    timestamp = datetime(2024, 3, 5, 12, 0, 1)
    mall_campaign = build_workbook(
        Export=[
            [
                " Receipt No ",
                "Voucher Type Code",
                "Voucher Value",
                "Redeem Date",
                "Redeem Outlet Name",
                "Receipt No",
            ],
            [7.0, "A", 10, timestamp, "Alpha Cafe", "ignored"],
            [],
            ["10000000001", 12.5, " 5.5 ", "6/3/2024", timestamp],
            ["R3", "a-min40", 7, timestamp],
            ["R4", "B", RawCell('t="e"><v>#N/A</v>'), 45000],
            ["R5", "B"],
        ],
        Sheet1=[["not the first sheet"]],
    )
    transactions = build_workbook(
        Sheet1=[
            ["Amount Spent", "ReceiptNo", "Type"],
            [20.5, "7", "Purchase"],
            [" 30 ", 10000000001],
            [1, "R3"],
            [-2, " R4"],
            ["$9", "R5"],
            [timestamp, "R5"],
        ]
    )
    sales = build_workbook(
        Sheet1=[["Title"]] * 7
        + [
            ["GTO Amount ($)", "Shop Name", "GTO Reporting Month"],
            [100.5, " Alpha Cafe", timestamp],
            ["7", "Beta Books", "apr-2024"],
            [1, 42, timestamp],
            [1, "Gamma Gym", 45000],
        ]
    )
    return {
        "site 1/combined_Mall_Campaign.xlsx": mall_campaign,
        "site 1/~$combined_Mall_Campaign.xlsx": b"lock",
        "site 1/combined_Mall_Trans (cut).xlsx": transactions[:200],
        "site 1/gto 08 notes.txt": b"text",
        "site 1/GTO_08.xlsx": sales,
        "site+2%/COMBINED_MALL_TRANS.xlsx": transactions,
        "site+2%/combined_Brand_Campaign.xlsx": build_workbook(
            Sheet1=[["Voucher Type Code"], ["A"]]
        ),
        "site+2%/GTO_08 empty.xlsx": b"",
        "gto 08/other.xlsx": sales,
    }


def write_all_tables(folder: Path) -> None:
    rng = random.Random(7)
    pos_tables = (
        schemas.MEMBER_TRANSACTIONS,
        schemas.MALL_REDEMPTIONS,
        schemas.BRAND_REDEMPTIONS,
    )
    for table, rows in zip(pos_tables, _generate_pos_tables(rng)):
        write_rows(folder, table, rows)

    indexed_tables = dict(
        zip(
            (schemas.GTO_RENTS, schemas.GTO_SALES, schemas.TENANT_LEASES),
            _generate_tenant_tables(rng),
        )
    )
    indexed_tables[schemas.OUTLET_CODES] = [
        ("(vacant)", " SS Outlet", None, "L9"),
        ("Alpha Cafe", "ss outlet", "Late Group", "L8"),
        ("Sigma Shoe", "SS OUTLET", "Later Group", "L7"),
        (None, "Beta Books - Level 2", "Beta Group", "L6"),
        ("nowhere", "Kappa Kidz", "Kappa Group", None),
        ("Gamma Gym", None, "Nobody", "L5"),
    ]
    indexed_tables[schemas.MAPPING_EDITS] = [
        ("the first", "Beta Books", True),
        (" THE FIRST", " Alpha Cafe", True),
        ("zzz", "Gamma Gym", True),
        ("zzz", " ", True),
        ("zzz", "No Such Shop", False),
        ("ZZZ", "Kappa Kids", False),
        ("zzz", None, False),
        ("unknown outlet", "Shop A", False),
        ("", "Shop A", False),
    ]
    indexed_tables[schemas.SCHEMA_MAPS] = _build_schema_mappings()
    for table, rows in indexed_tables.items():
        write_rows(
            folder, table, [(3 * row_index, *row) for row_index, row in enumerate(rows)]
        )
    write_rows(folder, schemas.EXPORT_ROWS, _build_export_rows())
    write_rows(folder, schemas.WORKBOOK_FILES, build_inbox_files().items())
