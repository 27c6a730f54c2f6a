"""Monetary and ratio aggregations that stay exact until the final rounding."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from salesmart.schema.table import MONEY


def money_sum(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum the non-null amounts in a group or window, returning null if there are none."""
    total = F.sum(amount)
    return (total.over(window) if window else total).cast(MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(money_sum(amount), F.lit(0).cast(MONEY))


def average_order_value(revenue: Column | str, order_count: Column | str) -> Column:
    """Return revenue per sale, rounded to the cent (HALF_UP). Unpriced sales are counted."""
    return F.round(F.try_divide(revenue, order_count), 2).cast(MONEY)


def mean_amount(total: Column | str, count: Column | str) -> Column:
    """Compute a mean to six decimal places from a sum and count, or null if the count is 0.

    Spark's built-in ``avg`` uses floating point for low-precision decimals, and its result cannot
    be merged with previously stored totals.
    """
    return F.round(F.try_divide(total, count), 6).cast("double")


def share(part: Column, total: Column) -> Column:
    """Return ``part / total`` unrounded, or null if either is null or ``total`` is 0."""
    return F.try_divide(part.cast("double"), total.cast("double"))


def correlation(x_col: str, y_col: str) -> Column:
    """Compute Pearson's r over non-null pairs; null if either is constant (``corr`` raises)."""
    both_not_null = F.col(x_col).isNotNull() & F.col(y_col).isNotNull()
    x, y = (
        F.when(both_not_null, F.col(name).cast("double")) for name in (x_col, y_col)
    )
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
