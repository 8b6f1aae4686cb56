"""Schemas for the input tables and the fact table."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise.errors import MissingColumnsError


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnsError(table_name, missing)


@dataclass(frozen=True, eq=False)
class TableSchema:
    """A table's name, column types and optional columns."""

    name: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast them to their declared types. Raise if a required column is missing."""
        require_columns(
            df,
            (column for column in self.columns if column not in self.optional),
            self.name,
        )
        present_columns = {
            column: dtype
            for column, dtype in self.columns.items()
            if column in df.columns
        }
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in present_columns.items()
            )
        )


REDEMPTION_COLUMNS = {
    "sr_no": "bigint",
    "voucher_code": "string",
    "voucher_value": "string",
    "outlet_code": "string",
    "outlet_name": "string",
    "redeem_date": "string",
    "receipt_no": "string",
}
MALL_REDEMPTIONS = TableSchema("mall_redemptions", REDEMPTION_COLUMNS)
BRAND_REDEMPTIONS = TableSchema("brand_redemptions", REDEMPTION_COLUMNS)

MEMBER_TRANSACTIONS = TableSchema(
    "member_transactions",
    {
        "sr_no": "bigint",
        "receipt_no": "string",
        "trans_date": "timestamp_ntz",
        "outlet_code": "string",
        "outlet_name": "string",
        "transaction_type": "string",
        "amount": "double",
        "points_earned": "double",
        "transact_ref5": "string",
        "transact_ref6": "string",
    },
    optional=("outlet_code", "points_earned", "transact_ref5", "transact_ref6"),
)

GTO_SALES = TableSchema(
    "gto_sales",
    {
        "row_no": "bigint",
        "shop_name": "string",
        "gto_reporting_month": "string",
        "gto_amount": "string",
    },
)

GTO_RENTS = TableSchema(
    "gto_rents",
    {
        "row_no": "bigint",
        "shop_name": "string",
        "gto_reporting_month": "date",
        "gto_amount": "double",
        "gto_rent": "double",
        "lease_status": "string",
        "nla_sqft": "double",
        "txn_count": "bigint",
        "customer_count": "bigint",
    },
    optional=("lease_status", "nla_sqft", "txn_count", "customer_count"),
)

TENANT_LEASES = TableSchema(
    "tenant_leases",
    {
        "row_no": "bigint",
        "shop_name": "string",
        "lease_no": "string",
        "trade_type": "string",
        "lease_status": "string",
    },
    optional=("lease_no", "lease_status"),
)

OUTLET_CODES = TableSchema(
    "outlet_codes",
    {
        "row_no": "bigint",
        "shop_name": "string",
        "brand": "string",
        "customer_group": "string",
        "lease_no": "string",
    },
)

MAPPING_EDITS = TableSchema(
    "mapping_edits",
    {
        "row_no": "bigint",
        "campaign_name": "string",
        "confirmed_gto_name": "string",
        "saved": "boolean",
    },
)

SCHEMA_MAPS = TableSchema(
    "schema_maps",
    {
        "row_no": "bigint",
        "dataset": "string",
        "original_column": "string",
        "canonical_column": "string",
    },
)

EXPORT_ROWS = TableSchema(
    "export_rows",
    {"file_path": "string", "sheet_row": "bigint", "cells": "array<string>"},
)

WORKBOOK_FILES = TableSchema(
    "workbook_files", {"file_path": "string", "content": "binary"}
)

CAMPAIGN_FACT = TableSchema(
    "campaign_fact",
    {
        "campaign_source": "string",
        "sr_no": "bigint",
        "voucher_code": "string",
        "voucher_value": "double",
        "outlet_code": "string",
        "outlet_name": "string",
        "redeemed_at": "timestamp_ntz",
        "month_start": "date",
        "month_year": "string",
        "receipt_no": "string",
        "amount": "double",
        "transaction_type": "string",
        "points_earned": "double",
    },
)

# Mappings from column name to the header used in the spreadsheets that sites send.
REDEMPTION_HEADERS = {
    "sr_no": "SrNo.",
    "voucher_code": "Voucher Type Code",
    "voucher_value": "Voucher Value",
    "outlet_code": "Redeem Outlet Code",
    "outlet_name": "Redeem Outlet Name",
    "redeem_date": "Redeem Date",
    "receipt_no": "Receipt No",
}
TRANSACTION_HEADERS = {
    "sr_no": "SrNo.",
    "receipt_no": "ReceiptNo",
    "trans_date": "Trans Date",
    "outlet_code": "Outlet Code",
    "outlet_name": "Outlet Name",
    "transaction_type": "Type",
    "amount": "Amount Spent",
    "transact_ref5": "TransactRef5",
    "transact_ref6": "TransactRef6",
}
OUTLET_CODE_HEADERS = {
    "shop_name": "Shop Name",
    "brand": "Brand",
    "customer_group": "Customer Group",
    "lease_no": "Lease No.",
}
SALES_HEADERS = {
    "shop_name": "Shop Name",
    "gto_reporting_month": "GTO Reporting Month",
    "gto_amount": "GTO Amount ($)",
}
