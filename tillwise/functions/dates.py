"""Parsing of manually entered dates. All functions are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_format,
    lit,
    regexp_extract,
    regexp_replace,
    trunc,
    try_to_date,
    when,
    year,
)

from tillwise.functions.text import PADDING_PATTERN

# Groups 1-3 capture a slash-separated date, 4-6 an ISO date and 7 the time. The last alternative is a catch-all,
# so a single replacement both validates the format and reorders the fields into ISO order.
_DATE_PATTERN = r"(?:(\d\d?)/(\d\d?)/(?!0000)(\d{4})|(?!0000)(\d{4})-(\d\d)-(\d\d))"
_DATE_INPUT_PATTERN = rf"(?s)^(?:{PADDING_PATTERN}{_DATE_PATTERN}( \d\d:\d\d(?::\d\d)?)?{PADDING_PATTERN}\z|.+)"
_DAY_FIRST_REPLACEMENT = "$3$4-$2$5-$1$6$7"
_MONTH_FIRST_REPLACEMENT = "$3$4-$1$5-$2$6$7"

MONTH_LABEL_FORMAT = "MMM-yyyy"


def parse_timestamp(text: Column | str, day_first: Column | bool) -> Column:
    """Parse an ISO or slash-separated date with an optional time. Other formats and invalid dates return null."""
    replacement = when(lit(day_first), _DAY_FIRST_REPLACEMENT).otherwise(
        _MONTH_FIRST_REPLACEMENT
    )
    return regexp_replace(text, _DATE_INPUT_PATTERN, replacement).try_cast(
        "timestamp_ntz"
    )


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def format_month_label(month: Column | str) -> Column:
    """Format a date as a month label such as `Jan-2024`."""
    return date_format(month, MONTH_LABEL_FORMAT)


def with_month_and_year(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Add `month` (e.g. `Jan`) and `year` columns, used to pivot the output table in spreadsheets."""
    return df.withColumns(
        {"month": date_format(date_col, "MMM"), "year": year(date_col)}
    )


def parse_reporting_month(text: Column | str) -> Column:
    """Parse a tenant's reporting month from an ISO date, a month-first date or a label such as `Mar-2024`."""
    label = regexp_extract(
        text,
        rf"^{PADDING_PATTERN}([A-Za-z]{{3}}-(?!0000)\d{{4}}){PADDING_PATTERN}\z",
        1,
    )
    month_from_date = month_start(parse_timestamp(text, day_first=False))
    return when(label == "", month_from_date).otherwise(
        try_to_date(label, MONTH_LABEL_FORMAT)
    )
