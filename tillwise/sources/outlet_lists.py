"""Read the manually maintained brand-to-shop, owner and lease mappings from the archive and from workbooks."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    col,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    nullif,
    transform,
    when,
)

from tillwise.functions.text import file_name, normalise_name, trimmed
from tillwise.operators.ordering import first_per_key, with_position
from tillwise.operators.skew import skew_join
from tillwise.session import stage
from tillwise.sources.inbox import InboxRules
from tillwise.sources.schemas import OUTLET_CODE_HEADERS
from tillwise.sources.workbooks import cell_text, read_sheet_rows

SHEET_NAME = "Sheet1"
LINEAGE_COLUMNS = ("origin", "file_path", "sheet_row")


def is_outlet_list() -> Column:
    name = file_name("file_path")
    return (
        name.endswith(".xlsx")
        & lower(name).contains("outlet")
        & lower(name).rlike("code|mapping")
    )


class OutletLists:
    """Parse outlet lists from archived sheet rows and inbox files. Either input may be None, but not both."""

    def __init__(self, archive_df: DataFrame | None, inbox_df: DataFrame | None):
        sources = (archive_df, _select_archive_rows), (inbox_df, _decode_inbox_rows)
        source_dfs = [
            read(df.filter(is_outlet_list())) for df, read in sources if df is not None
        ]
        rows = reduce(DataFrame.unionByName, source_dfs)
        self._rows = stage(
            rows.withColumn("file", concat_ws(":", "origin", "file_path"))
        )
        headers = transform("cells", trimmed).alias("headers")
        candidates_df = self._rows.select(
            "file", col("sheet_row").alias("header_row"), headers
        )
        key_headers = lit(
            [OUTLET_CODE_HEADERS["shop_name"], OUTLET_CODE_HEADERS["brand"]]
        )
        self._headers = stage(
            first_per_key(
                candidates_df.filter(arrays_overlap("headers", key_headers)),
                ["file"],
                "header_row",
            )
        )

    def entries(self) -> DataFrame:
        """Return the non-empty rows below each list's header, with a `row_no` so they can be used as `outlet_codes`."""
        rows = skew_join(self._rows, self._headers, "file")
        data_df = rows.filter("sheet_row > header_row AND array_max(cells) IS NOT NULL")
        value_cols = (
            get("cells", array_position("headers", header).cast("int") - 1).alias(name)
            for name, header in OUTLET_CODE_HEADERS.items()
        )
        key_cols = {
            f"{name}_norm": nullif(normalise_name(name), lit(""))
            for name in ("shop_name", "brand")
        }
        numbered_df = with_position(
            data_df.select(*LINEAGE_COLUMNS, *value_cols).withColumns(key_cols),
            *LINEAGE_COLUMNS,
        )
        return numbered_df.withColumnRenamed("position", "row_no")

    def file_report(self) -> DataFrame:
        """Return one row per file with the `reason` it was skipped, or a null `reason` if it was parsed."""
        files = self._rows.groupBy("file", "origin", "file_path").agg(
            F.max("problem").alias("problem")
        )
        reason_expr = (
            "coalesce(problem, if(header_row IS NULL, 'no header row', NULL)) AS reason"
        )
        return files.join(self._headers, "file", "left").selectExpr(
            "origin", "file_path", reason_expr
        )


def _select_archive_rows(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "'archive' AS origin",
        "file_path",
        "sheet_row",
        "cells",
        "string(NULL) AS problem",
    )


def _decode_inbox_rows(files: DataFrame) -> DataFrame:
    has_sheet = col("sheet_name") == SHEET_NAME
    return read_sheet_rows(files.filter(InboxRules().is_workbook()), SHEET_NAME).select(
        lit("inbox").alias("origin"),
        "file_path",
        "sheet_row",
        when(has_sheet, transform("cells", cell_text)).alias("cells"),
        expr(
            f"if(sheet_name != '{SHEET_NAME}', 'no sheet named {SHEET_NAME}', 'unreadable: ' || error) AS problem"
        ),
    )
