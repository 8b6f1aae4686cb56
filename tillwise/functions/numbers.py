"""Numeric parsing, validation and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    coalesce,
    lit,
    regexp_replace,
    rint,
    when,
)

from tillwise.functions import as_column
from tillwise.functions.text import PADDING_PATTERN, WHITE_SPACE


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def _parse_number(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    # Casting already strips ASCII whitespace, so the slower trim is rarely evaluated.
    number = coalesce(
        text.try_cast(data_type), btrim(text, lit(WHITE_SPACE)).try_cast(data_type)
    )
    return when(text.rlike(rf"^{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z"), number)


def parse_decimal(text: Column | str) -> Column:
    """Parse a string such as `10` or ` -2.50 ` as a double. `$10`, `1,200` and `1e3` return null."""
    return _parse_number(text, r"[+-]?\d+(?:\.\d+)?", "double")


def parse_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a bigint. Anything else returns null."""
    return _parse_number(text, r"[+-]?\d+", "bigint")


def format_decimal(number: Column | str) -> Column:
    """Format a double in fixed-point notation, without trailing fractional zeros."""
    number = as_column(number)
    fixed_point = regexp_replace(
        number.try_cast("decimal(38,20)").try_cast("string"), r"\.?0*$", ""
    )
    return coalesce(
        fixed_point,
        number.try_cast("decimal(38,0)").cast("string"),
        number.cast("string"),
    )


def round_for_display(number: Column | str, decimals: int = 4) -> Column:
    """Round a statistic for display. Adding zero normalises -0.0 to 0.0."""
    scale = 10.0**decimals
    return rint(as_column(number) * scale) / scale + 0.0


def round_columns(*names: str, decimals: int = 4) -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces the named columns with their rounded values."""
    return {name: round_for_display(name, decimals) for name in names}


def round_half_even(number: Column | str, decimals: int = 2) -> Column:
    """Round a monetary amount or ratio half to even.

    Floating-point error from summation order is rounded off first, so that ties are detected exactly.
    """
    return bround(F.round(number, 9), decimals)


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(number), lit(0.0))
