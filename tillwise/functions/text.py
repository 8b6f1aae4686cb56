"""String cleaning for manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, substring_index, when

from tillwise.functions import as_column

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex matching zero or more of those characters.
PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Fast path: trimming by a character list is slow, and most values start and end with visible ASCII.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalise_name(name: Column | str) -> Column:
    """Trim and lowercase a shop, outlet or brand name for comparison."""
    return lower(trimmed(name))


def file_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def contains_all(text: Column, substrings: tuple[str, ...]) -> Column:
    """Return whether the text contains all of the substrings, in any order."""
    condition = text.contains(substrings[0])
    for substring in substrings[1:]:
        condition &= text.contains(substring)
    return condition
