"""Calendar period expressions for sale dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_and_month(date_col: str = "sale_date") -> list[Column]:
    """Return ``year`` and ``month`` columns, both null if the date is null."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def month_number(date_col: Column | str = "sale_date") -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def split_month_number(month_index: Column) -> list[Column]:
    """Convert a ``month_number`` back to ``year`` and ``month`` columns."""
    return [
        F.floor(month_index / 12).cast("int").alias("year"),
        (F.pmod(month_index, 12) + 1).cast("int").alias("month"),
    ]
