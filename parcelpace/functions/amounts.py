"""Monetary sums that are exact to the cent, and percentages that handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(20, 2)


def cents(amount: str) -> Column:
    """Convert an amount to whole cents, which doubles represent and sum exactly in any order."""
    return F.rint(F.col(amount).cast("double") * 100)


def total(amount: str) -> Column:
    """Sum an amount to the cent; null if there are no non-null values."""
    return F.sum(cents(amount)) / 100


def sum_money(amount: Column) -> Column:
    """Sum an amount as a decimal for finance reports; zero if there are no non-null values."""
    return F.coalesce(F.sum(amount.cast(MONEY)), F.lit(0)).cast(MONEY)


def sum_counts(count: Column | str) -> Column:
    """Sum a count column; zero if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0).cast("long"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if ``denominator`` is zero."""
    return F.try_divide(100 * numerator, denominator)
