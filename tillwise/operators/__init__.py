"""DataFrame-to-DataFrame transformations, independent of where their input is stored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without evaluating them twice.

    Predicate pushdown moves an ordinary filter below the projection by inlining the column expressions into it.
    The optimiser does not push down a generator.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")


def drop_null_months(df: DataFrame) -> DataFrame:
    """Drop rows with a null month. The generator outputs the month, so later null checks are not pushed below it."""
    return df.withColumn(
        "month_start",
        expr("explode(if(month_start IS NULL, NULL, array(month_start)))"),
    )
