"""Column expressions. All of them are evaluated in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name for use in SQL. Required for spreadsheet headers such as `SrNo.`."""
    return "`" + name.replace("`", "``") + "`"
