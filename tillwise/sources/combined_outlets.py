"""Extract outlet names from the combined redemption and transaction workbooks, as known names for shop resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    count,
    expr,
    lower,
    transform,
    translate,
    when,
)

from tillwise.functions.text import file_name, normalise_name, trimmed
from tillwise.operators import filter_without_pushdown
from tillwise.operators.skew import skew_join
from tillwise.session import stage
from tillwise.sources.inbox import ROLE_KEYWORDS, InboxRules
from tillwise.sources.workbooks import SHEET_LAYOUTS, cell_text, read_sheet_rows

# File roles that have an outlet name column. The first role whose keyword is in the file name determines the header.
ROLES = ("transactions", "mall", "brand")


def expected_outlet_header() -> Column:
    """Return the outlet name header for a combined workbook, or null for any other file.

    Spaces and hyphens in the file name are treated as `_`.
    """
    normalised_name = translate(lower(file_name("file_path")), " -", "__")
    headers = (
        when(
            normalised_name.contains(*ROLE_KEYWORDS[role]),
            SHEET_LAYOUTS[role].headers["outlet_name"],
        )
        for role in ROLES
    )
    return when(InboxRules().is_workbook(), coalesce(*headers))


class CombinedOutlets:
    """Outlet names from the combined workbooks in `files` (`file_path`, `content`). Each workbook is parsed once."""

    def __init__(self, files: DataFrame):
        rows = stage(
            read_sheet_rows(files.filter(expected_outlet_header().isNotNull()))
        )
        self._files = rows.filter("sheet_row IS NULL").select("file_path", "error")

        headers = transform("cells", lambda cell: trimmed(cell["text_value"]))
        exact_position = array_position(headers, expected_outlet_header())
        case_insensitive_position = array_position(
            transform(headers, lambda header: lower(header)),
            lower(expected_outlet_header()),
        )
        column_position = (
            when(exact_position > 0, exact_position)
            .otherwise(case_insensitive_position)
            .cast("int")
            .alias("place")
        )
        self._columns = stage(
            rows.filter("sheet_row = 0").select("file_path", column_position)
        ).filter("place > 0")

        data_rows = skew_join(rows.filter("sheet_row > 0"), self._columns, "file_path")
        raw_name_counts = data_rows.groupBy(
            "file_path", cell_text(expr("get(cells, place - 1)")).alias("outlet_name")
        ).count()
        name_counts = filter_without_pushdown(
            raw_name_counts.withColumn("outlet_name", normalise_name("outlet_name")),
            "outlet_name != ''",
        )
        self._by_file = stage(
            name_counts.groupBy("file_path", "outlet_name").agg(
                F.sum("count").alias("n_rows")
            )
        )

    def names(self) -> DataFrame:
        """Return each trimmed, lower-cased `outlet_name` with its row count and file count."""
        return self._by_file.groupBy("outlet_name").agg(
            F.sum("n_rows").alias("n_rows"), count("*").alias("n_files")
        )

    def file_report(self) -> DataFrame:
        """Return the distinct name count for each workbook, with a `reason` when it is 0."""
        name_counts = self._by_file.groupBy("file_path").count()
        files = self._files.join(self._columns, "file_path", "left").join(
            name_counts, "file_path", "left"
        )
        reason_sql = """CASE WHEN error IS NOT NULL THEN 'unreadable: ' || error
                         WHEN place IS NULL THEN 'no column ' || header
                         WHEN count IS NULL THEN 'no names' END AS reason"""
        files_with_header = files.withColumn("header", expected_outlet_header())
        return files_with_header.selectExpr(
            "file_path", "coalesce(count, 0) AS n_names", reason_sql
        )
