"""Business rules encoded in voucher codes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract, when

from tillwise.functions import as_column
from tillwise.functions.text import trimmed

Exclusions = Sequence[tuple[str, float]]

# Vouchers excluded from all analyses, as (substring of the lowercased code, face value) pairs.
EXCLUDED_VOUCHERS: Exclusions = (("min40", 7), ("min300", 25))

# Face values of the year-end reward tiers.
REWARD_TIER_VALUES = {
    "EYR-35000": "2500",
    "EYR-75000": "5625",
    "EYR-100000": "7500",
    "EYR-150000": "11250",
}


def is_excluded(
    code: Column | str, value: Column | str, exclusions: Exclusions = EXCLUDED_VOUCHERS
) -> Column:
    """Return whether a voucher matches an exclusion rule. A null code or value never matches."""
    condition = lit(False)
    for token, face_value in exclusions:
        condition |= lower(code).contains(token) & (as_column(value) == face_value)
    return coalesce(condition, lit(False))


def extract_voucher_value(code: Column | str, year: int = 2024) -> Column:
    """Extract the face value after `year` in a code, falling back to its reward tier's value, then an empty string."""
    code = trimmed(code)
    value = when(code.contains(f"{year}-"), regexp_extract(code, f"{year}-([^_]*)", 1))
    for tier, face_value in REWARD_TIER_VALUES.items():
        value = value.when(code.contains(tier), face_value)
    return value.otherwise("")
